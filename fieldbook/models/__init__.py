"""Predictive models trained on sales and visit history, each evaluated on held-out data."""
