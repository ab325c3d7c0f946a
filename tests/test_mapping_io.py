"""The mapping CSV and exports survive a write and a read unchanged."""
from usagelens.sources.export import export, read_export

# Made-up ids and names covering quoting, spacing and scripts.
ODD_NAMES = [
    ("a", 'Nana, Den'), ('"a"', 'She said "hi"'), ("  b ", "back\\slash"), ("c\t", "  Émile  "),
    ("d", "李 小龍"), ("e", ""), ("f", None), ("g", "two\nlines"), ("h", "x" * 5000),
]


def test_export_replaces_earlier_copies(spark, tmp_path):
    df = spark.createDataFrame([("PRO", 1.5), (None, None)], "tier string, value double")
    folder = str(tmp_path / "out")
    export(df, folder)
    export(df, folder)
    assert sorted(map(tuple, read_export(spark, folder).collect()), key=str) == sorted(
        [("PRO", 1.5), (None, None)], key=str)
    assert read_export(spark, folder, "csv").count() == 2
