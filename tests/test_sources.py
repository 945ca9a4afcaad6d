import os

from pluvium.sources.tables import scan_available


def test_unreadable_keys_are_skipped_and_reported(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/a")
    spark.range(2).write.parquet(f"{scratch}/b")
    os.makedirs(f"{scratch}/broken")
    with open(f"{scratch}/broken/part-0.parquet", "w") as f:
        f.write("not parquet")  # made up for the test: a corrupt file
    out, skipped = scan_available(
        spark, {"A": f"{scratch}/a", "B": f"{scratch}/b", "C": f"{scratch}/missing", "D": f"{scratch}/broken"}
    )
    assert out.count() == 5
    assert sorted(k for k, _ in skipped) == ["C", "D"]
