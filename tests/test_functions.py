"""Tests for column expressions, using synthetic values."""

import random

import pytest
from pyspark.sql.functions import col, lit, regexp_extract

from casemart.functions.cases import age_in_years, percent
from casemart.functions.codegen import isolate_codegen
from casemart.functions.dates import DateLayout, date_key, parse_date
from casemart.functions.keys import natural_key, raw_digest, split_natural_key
from casemart.functions.text import clean, first_number
from casemart.model import UNKNOWN
from casemart.operators.literals import create_local_dataframe
from casemart.storage.scratch import materialize
from tests.awkward_data import clean_value, build_natural_key

DATE_KEYS = {
    "2021-03-04": 20210304,
    "2021-3-4": 20210304,
    "\xa02021-03-04\t": 20210304,
    "2021-03-04 10:11:12": 20210304,
    "2021-03-04 0:0:0": 20210304,
    "2021/3/4": 20210304,
    "04/03/2021": 20210403,
    "25/12/2020": 20201225,
    "2020-02-29": 20200229,
    "0202-01-05": 2020105,
    "1582-10-10": 15821010,
    "2011-12-30": 20111230,
    "2021-02-29": -1,
    "2021-03-04 24:00:00": -1,
    "2021-03-04 10:11": -1,
    "2021-03-04T10:11:12": -1,
    "2021-003-04": -1,
    "12021-03-04": -1,
    "0000-01-01": -1,
    "00/00/0000": -1,
    "13/13/2021": -1,
    "2021-03": -1,
    "2021": -1,
    "sem data": -1,
    "": -1,
    None: -1,
}
AGES = {
    "34 anos, 2 meses, 5 dias": 34,
    "72ANOS": 72,
    " 8 \xa0Anos ": 8,
    "3 meses e 40 anos": 40,
    "996 anos": 996,
    "0000000000012 anos": 12,
    "2147483647 anos": 2147483647,
    "7 meses": 0,
    "12 DIAS": 0,
    "2147483648 anos, 1 dia": -1,
    "anos e meses ignorados": -1,
    "1 mês": -1,
    "45": -1,
    "9" * 100_000: -1,
    None: -1,
}


def evaluate(spark, expression, values) -> dict:
    """Return the expression's result for each `value`. The input is materialized to exercise generated code."""
    df = materialize(
        create_local_dataframe(spark, [(value,) for value in values], "value string")
    )
    return dict(df.select("value", expression).collect())


def test_clean_matches_python_for_all_latin_1_characters(spark):
    values = [None, "", "Não", " não ", "Não Informado", "a  b", " x"]
    values += [
        text for code in range(256) for text in (chr(code), f"{chr(code)}a{chr(code)}")
    ]
    expected = {value: clean_value(value) for value in values}
    assert evaluate(spark, clean("value"), values) == expected
    assert expected[None] == expected["\xa0"] == UNKNOWN


@pytest.mark.parametrize(("ansi", "zone"), [("true", "UTC"), ("false", "Pacific/Apia")])
def test_date_keys_do_not_depend_on_session_settings(spark, configure, ansi, zone):
    configure("spark.sql.ansi.enabled", ansi)
    configure("spark.sql.session.timeZone", zone)
    assert evaluate(spark, date_key(parse_date("value")), DATE_KEYS) == DATE_KEYS


def test_custom_date_layouts_override_defaults(spark):
    dotted_layouts = [DateLayout(r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1")]
    keys = evaluate(
        spark,
        date_key(parse_date("value", dotted_layouts)),
        ["04.03.2021", "2021-03-04"],
    )
    assert keys == {"04.03.2021": 20210304, "2021-03-04": -1}


def test_parses_age_in_years(spark):
    assert evaluate(spark, age_in_years("value"), AGES) == AGES


def test_labels_sort_by_their_first_number(spark):
    sort_keys = evaluate(
        spark, first_number("value"), ["10 a 19", "de 5 a 9", "idoso", "1" + "0" * 30]
    )
    assert sorted(sort_keys, key=sort_keys.get) == [
        "de 5 a 9",
        "10 a 19",
        "idoso",
        "1" + "0" * 30,
    ]


def test_natural_keys_round_trip(spark):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices("|\\ sbvá", k=rng.randrange(5))) or None for _ in "abc"]
        for _ in range(500)
    ]
    keyed_df = create_local_dataframe(
        spark, rows, "a string, b string, c string"
    ).withColumn("key", natural_key(["a", "b", "c"]))
    for *values, key, parts in keyed_df.withColumn(
        "parts", split_natural_key("key")
    ).collect():
        assert key == build_natural_key(values)
        assert parts == [clean_value(value) for value in values]


def test_raw_digest_distinguishes_nulls_and_column_boundaries(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("ab", ""),
        ("a", "b"),
        ("\xfe", "a"),
        ("�", "a"),
    ]
    digests_df = materialize(
        create_local_dataframe(spark, rows, "a string, b string")
    ).select(raw_digest(["a", "b"]))
    assert digests_df.distinct().count() == len(rows)


def test_percent_returns_zero_for_zero_denominator(spark):
    assert dict(spark.range(3).select("id", percent(lit(3), "id")).collect()) == {
        0: 0.0,
        1: 300.0,
        2: 150.0,
    }


@pytest.mark.parametrize("layout", ["d/M", "yyyy-M-d-d", "yy-M-d"])
def test_date_layout_requires_year_month_and_day(layout):
    with pytest.raises(ValueError, match="once each"):
        DateLayout.of(layout)


def test_isolate_codegen_does_not_duplicate_generated_code(spark):
    digits = regexp_extract(col("id").cast("string"), r"(\d)", 1)

    def count_matcher_calls(expression) -> int:
        query_execution = spark.range(3).select(expression)._jdf.queryExecution()
        return (
            spark._jvm.PythonSQLUtils.explainString(query_execution, "codegen")
            .lower()
            .count("matcher(")
        )

    assert (
        count_matcher_calls(isolate_codegen(digits)) == count_matcher_calls(digits) > 0
    )
