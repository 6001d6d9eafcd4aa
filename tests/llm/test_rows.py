import pytest

from wickline.llm.rows import build_row_key

HASH_COLLISION_CASES = {
    "nulls": ("'x' AS one, string(NULL) AS other", "NULL, 'x'"),
    "maps": ("map('k', 1) AS `a.b`", "map('k', 2)"),
    "nested_nulls": ("array(1, NULL) AS items", "array(NULL, 1)"),
    "variants": (
        "parse_json('[1]') AS extra, NULL AS nothing",
        "parse_json('[2]'), NULL",
    ),
}


@pytest.mark.parametrize(
    "one, other", HASH_COLLISION_CASES.values(), ids=HASH_COLLISION_CASES
)
def test_only_identical_rows_share_a_row_key(spark, one, other):
    df = spark.sql(
        " UNION ALL ".join(
            f"SELECT 7 AS doc_id, {values}" for values in (one, one, other)
        )
    )
    assert sorted(
        row["count"]
        for row in df.groupBy(build_row_key(df, "doc_id")).count().collect()
    ) == [1, 2]
