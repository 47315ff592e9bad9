from pyspark.sql import functions as F

from salesmart.llm.boilerplate import drop_boilerplate
from salesmart.sources.frames import create_local_df
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support import assert_rows_equal


def test_drops_only_lines_above_per_host_ratio(spark):
    cases = [
        ("http://a.example/1", "menu\nfirst\n\n menu\t", "first\n"),
        ("http://a.example/2", "second\nmenu\r\n\nhalf", "second\n\nhalf"),
        ("http://a.example/3", "menu", ""),
        ("http://a.example/4", "half\nhalf\nhalf\n", "half\nhalf\nhalf\n"),
        ("http://a.example/5", None, None),
        ("http://b.example/1", "menu\nalone", "menu\nalone"),
        *[("http://c.example/", "mirrored\npage", "mirrored\npage")] * 3,
        *[(None, f"menu\n{i}", f"menu\n{i}") for i in range(3)],
    ]
    pages_df = create_local_df(
        spark, [row[:2] for row in cases], "url string, text string"
    )
    host = F.try_parse_url("url", F.lit("HOST"))
    cleaned_df = drop_boilerplate(
        with_conflicting_columns(pages_df), host, ratio=0.5, min_pages=2
    )
    assert cleaned_df.columns == ["url", "text", *CONFLICTING_COLUMNS]
    assert_rows_equal(
        cleaned_df, [(url, text, *CONFLICTING_COLUMNS) for url, _, text in cases]
    )


def test_cleans_pages_with_many_lines(spark):
    texts = ["\n".join(f"{i}\n{page} {i}" for i in range(50_000)) for page in "ab"]
    pages_df = create_local_df(
        spark, [("site", text) for text in texts], "site string, text string"
    )
    cleaned_df = drop_boilerplate(pages_df, "site", 0.5, 2, count_column="cut")
    expected = ["\n".join(f"{page} {i}" for i in range(50_000)) for page in "ab"]
    assert_rows_equal(cleaned_df, [("site", text, 50_000) for text in expected])
