"""Monthly visit scheduling by cheapest insertion over a stream of each rep's customers."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd

from fieldbook.kernels.sphere import arc_km, to_cartesian

MISSED_VISIT_COST = 1e6
IMPROVEMENT_PASSES = 2
CUSTOMERS_PER_BATCH = 128
HOME_INDEX = 0
VISIT_COLUMNS = ["customer_key", "day", "position", "leg_km", "arrival_minute"]


class PlanningConstraints(NamedTuple):
    """Monthly capacity limits, and the cost weight for balancing workload across days."""

    day_count: int
    day_minutes: float
    minutes_per_km: float
    evenness: float


class MonthSchedule:
    """One rep's daily routes, as round trips from home. Only scheduled customers are stored.

    Each row of `routes` lists a day's location indices, padded with `HOME_INDEX`.
    """

    def __init__(self, home: np.ndarray, limits: PlanningConstraints) -> None:
        self.limits = limits
        self.places = home[:, None]
        self.keys = [None]
        self.minutes = [0]
        self.due = [0]
        self.routes = np.full((limits.day_count, 2), HOME_INDEX)
        self.legs = np.zeros((limits.day_count, 1))
        self.loads = np.zeros(limits.day_count)

    def offer(self, customers: pd.DataFrame) -> None:
        """Schedule one visit per customer, in order, where capacity allows.

        Adding visits never frees capacity, so customers that do not fit now are skipped in bulk.
        """
        points = to_cartesian(customers["lat"].to_numpy(), customers["lon"].to_numpy())
        keys, minutes, due = (
            customers[x].to_numpy() for x in ("customer_key", "minutes", "due")
        )
        min_detours = self._detours(points[:, :, None]).min(axis=2)
        feasible = (self.loads + min_detours).min(
            axis=1
        ) + minutes <= self.limits.day_minutes
        for row in np.flatnonzero(feasible):
            if visits := self._best_visits(points[:, row], minutes[row], 1):
                self.places = np.column_stack([self.places, points[:, row]])
                self.keys.append(keys[row])
                self.minutes.append(minutes[row])
                self.due.append(due[row])
                self._insert(len(self.keys) - 1, visits)

    def improve(self) -> None:
        """Remove each customer in turn and reinsert all its due visits at the lowest cost."""
        for location in range(1, len(self.keys)):
            for day in np.nonzero(self.routes == location)[0]:
                self._set_day(
                    day, [stop for stop in self._stops(day) if stop != location]
                )
            visits = self._best_visits(
                self.places[:, location], self.minutes[location], self.due[location]
            )
            self._insert(location, visits)

    def visits(self) -> Iterator[tuple]:
        """Yield each scheduled visit as a tuple matching `VISIT_COLUMNS`."""
        for day, legs in enumerate(self.legs):
            elapsed_minutes = 0.0
            for position, (location, km) in enumerate(zip(self._stops(day), legs), 1):
                elapsed_minutes += km * self.limits.minutes_per_km
                yield self.keys[location], day, position, km, elapsed_minutes
                elapsed_minutes += self.minutes[location]

    def _stops(self, day: int) -> list[int]:
        return [
            location for location in self.routes[day].tolist() if location != HOME_INDEX
        ]

    def _detours(self, points: np.ndarray) -> np.ndarray:
        """Return the driving minutes added by inserting a point at each position of each route."""
        km = arc_km(points, self.places)[..., self.routes]
        detours = (km[..., :-1] + km[..., 1:] - self.legs) * self.limits.minutes_per_km
        detours[..., 1:] += np.where(self.routes[:, 1:-1] == HOME_INDEX, np.inf, 0)
        return detours

    def _best_visits(
        self, point: np.ndarray, minutes: float, count: int
    ) -> list[tuple[int, int]]:
        """Return the cheapest (day, index) insertions for up to `count` evenly spaced visits."""
        detours = self._detours(point)
        min_detours = detours.min(axis=1)
        feasible = self.loads + min_detours + minutes <= self.limits.day_minutes
        allowed = _candidate_visit_days(self.limits.day_count, count) & feasible
        costs = np.where(
            allowed, min_detours + self.limits.evenness * self.loads, MISSED_VISIT_COST
        )
        best_costs = costs[costs.min(axis=2).sum(axis=1).argmin()]
        days = best_costs.argmin(axis=1)[best_costs.min(axis=1) < MISSED_VISIT_COST]
        return [(day, detours[day].argmin()) for day in days]

    def _insert(self, location: int, visits: list[tuple[int, int]]) -> None:
        for day, index in visits:
            stops = self._stops(day)
            self._set_day(day, [*stops[:index], location, *stops[index:]])

    def _set_day(self, day: int, stops: list[int]) -> None:
        if len(stops) == self.legs.shape[1]:
            self.routes, self.legs = (
                np.pad(x, [(0, 0), (0, 1)]) for x in (self.routes, self.legs)
            )
        route = self.routes[day]
        route[:], route[1 : len(stops) + 1] = HOME_INDEX, stops
        self.legs[day] = arc_km(self.places[:, route[:-1]], self.places[:, route[1:]])
        driving_minutes = self.legs[day].sum() * self.limits.minutes_per_km
        self.loads[day] = driving_minutes + sum(
            self.minutes[location] for location in stops
        )


def plan_months(
    batches: Iterator[pd.DataFrame], limits: PlanningConstraints
) -> Iterator[pd.DataFrame]:
    """Yield each rep's scheduled visits. Customers must be sorted by rep and then by priority.

    Every customer is considered for a first visit before any customer gets a second.
    """
    groups = (
        group for batch in batches for group in batch.groupby("rep_id", sort=False)
    )
    for _, rep_groups in groupby(groups, itemgetter(0)):
        schedule = None
        for _, customers in rep_groups:
            schedule = schedule or MonthSchedule(
                to_cartesian(*customers[["home_lat", "home_lon"]].iloc[0]), limits
            )
            for start in range(0, len(customers), CUSTOMERS_PER_BATCH):
                schedule.offer(customers.iloc[start : start + CUSTOMERS_PER_BATCH])
        for _ in range(IMPROVEMENT_PASSES):
            schedule.improve()
        yield pd.DataFrame(schedule.visits(), columns=VISIT_COLUMNS)


def _candidate_visit_days(day_count: int, visit_count: int) -> np.ndarray:
    """Return a (start day, visit, day) mask of the days near each visit's evenly spaced target."""
    days = np.arange(day_count)
    spacing = day_count / visit_count
    target_days = days[:, None] + spacing * np.arange(visit_count)
    offset = (days - target_days[..., None]) % day_count
    return np.minimum(offset, day_count - offset) <= spacing / 4
