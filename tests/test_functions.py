from datetime import date

import pytest
from pyspark.sql.functions import array, col, explode, lit

from scorebook.functions import cricket, dates, numbers, text, urls

# Examples from RFC 3986 section 5.4, resolved against the base URL http://a/b/c/d;p?q.
RESOLVED_URLS = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g..": "http://a/b/c/g..",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/./x": "http://a/b/c/g#s/./x",
    "http:g": "http:g",
    None: None,
}


def resolve(target):
    return urls.remove_dot_segments(urls.join_url(lit("http://a/b/c/d;p?q"), target))


def only_day(entry):
    return dates.earliest_date(array(entry))


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (resolve, RESOLVED_URLS),
        (text.is_blank, {None: True, "": True, " ": False}),
        (text.strip, {" \n a  b \t": "a  b", " ": ""}),
        (text.file_stem, {"a/v1.2/7.v2.json": "7.v2", "v1.2/7": "7", "7.json": "7"}),
        (text.top_folder, {"a b/c/7.json": "a b", "7.json": "", "/7.json": ""}),
        (
            text.folded_name,
            {" ZOË  O'Dea-K ": "zoe o'dea-k", "Zoë": "zoe", None: None},
        ),
        (
            cricket.format_of,
            {"IT20": "t20", "t20 contest": "test", "periodic": "odi", "": None},
        ),
        (
            numbers.truncated_numeral,
            {
                "04": 4,
                "3.9": 3,
                "-2": -2,
                "2nd": None,
                "NaN": None,
                "3d": None,
                "9" * 12: None,
            },
        ),
        (
            numbers.whole_number,
            {"50.0": 50, "-7": -7, "50.5": None, "six": None, "9" * 12: None},
        ),
        (
            only_day,
            {
                "2020-02-29": date(2020, 2, 29),
                "2019-02-29": None,
                "2019-1-5": None,
                "2019": None,
            },
        ),
    ],
)
def test_text_expressions(spark, function, expected):
    input_df = spark.range(1).select(explode(lit(list(expected))).alias("text"))
    assert dict(input_df.select("text", function(col("text"))).collect()) == expected


def test_rounded_ratio_rounds_half_up_without_floating_point_error(spark):
    ratio = numbers.rounded_ratio(lit(1005), lit(1000), places=2)
    assert spark.range(1).select(ratio).first()[0] == 1.01
