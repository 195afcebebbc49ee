"""Tests that outlining a JSON line across tasks yields the same items for any byte range split."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from fieldbook.formats.json_outlines import MAX_TEXT_BYTES, ExcludedContainers
from fieldbook.sources.large_json import JsonLines
from tests.rows import values

DOCUMENT_SCHEMA = (
    "struct<meta: struct<home: map<string, string>>, days: map<string, array<bigint>>>"
)
ITEMS_SCHEMA = "array<struct<n: int, names: array<string>>>"


def generate_special_char_text(rng: Random) -> str:
    return "".join(rng.choices('""\\\\,[]{}:\n aé🙂', k=rng.randint(0, 12)))


def document(rng: Random) -> dict:
    def generate_items() -> list[dict]:
        indices = range(rng.randint(0, 8))
        return [
            {"n": n, "names": [generate_special_char_text(rng), "\\" * n**3]}
            for n in indices
        ]

    home = {
        "lat": generate_special_char_text(rng),
        "lon": generate_special_char_text(rng),
    }
    return {
        "meta": {"home": home},
        "days": {
            f"{n}{generate_special_char_text(rng)}": generate_items() for n in range(3)
        },
    }


@pytest.mark.parametrize("range_bytes", [1, 7, 900])
def test_ranges_can_split_strings_escapes_and_multibyte_characters(
    spark, tmp_path, range_bytes
):
    rng = Random(range_bytes)
    documents = [document(rng) for _ in range(3)]
    # The first line is intentionally invalid JSON.
    lines = [
        '// say "hi [{',
        *(json.dumps(doc, ensure_ascii=False) for doc in documents),
    ]
    (tmp_path / "lines.json").write_bytes("\r\n".join(lines).encode("utf-8-sig"))

    reader = JsonLines(
        spark,
        str(tmp_path),
        ExcludedContainers(2, b"[", 60),
        "malformed in ",
        range_bytes,
    )
    outlines = reader.outlines().filter(F.col("outline") != lines[0])
    days = reader.parse(outlines, F.col("outline"), "value", DOCUMENT_SCHEMA).select(
        "file",
        "line_no",
        "value.meta.home",
        F.explode("value.days").alias("day", "cuts"),
    )
    actual = reader.blocks(days, ITEMS_SCHEMA).select(
        "line_no", "day", F.inline("items"), "home"
    )
    assert values(actual) == [
        (line_no, day, item["n"], item["names"], doc["meta"]["home"])
        for line_no, doc in enumerate(documents, 2)
        for day, items in doc["days"].items()
        for item in items
    ]


def test_long_line_is_distributed_across_tasks(spark, tmp_path):
    records = [{"n": n, "names": ['"],[']} for n in range(100_000)]
    (tmp_path / "line.json").write_text(json.dumps(records))
    reader = JsonLines(
        spark,
        str(tmp_path),
        ExcludedContainers(0, b"[{", 10_000),
        "malformed in ",
        50_000,
    )
    by_task = (
        reader.outline_parts()
        .withColumn("task", F.spark_partition_id())
        .groupBy("task")
    )
    ranges_per_task = values(by_task.count(), "count")
    assert max(ranges_per_task) < 0.6 * sum(ranges_per_task)

    offsets = reader.outlines().select(
        "file", F.from_json("outline", "array<bigint>").alias("cuts")
    )
    block_sizes = values(
        reader.blocks(offsets, ITEMS_SCHEMA).select(F.size("items").alias("size"))
    )
    assert (sum(block_sizes), max(block_sizes) < 500) == (len(records), True)


def test_line_text_limit_is_enforced_across_ranges(spark, tmp_path):
    (tmp_path / "prose.json").write_text("x" * (MAX_TEXT_BYTES + 1))
    reader = JsonLines(
        spark,
        str(tmp_path),
        ExcludedContainers(0, b"["),
        "malformed in ",
        MAX_TEXT_BYTES // 8,
    )
    with pytest.raises(Exception, match="outside its lists in .*prose.json"):
        reader.outlines().collect()
