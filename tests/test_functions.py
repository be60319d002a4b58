"""Test column functions against their Python equivalents and hand-computed values."""

import csv
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from freightstar.functions import csv_fields, dates, numbers, text
from freightstar.functions.draws import DeterministicRandom
from freightstar.rules import DEFAULT_RULES, Rules
from freightstar.schemas import DAY, INT, MONEY
from freightstar.warehouse.dimensions import build_date_dimension
from tests.support import create_df, collect_sorted


@pytest.fixture
def check(spark):
    def assert_maps(column_fn, data_type, expected):
        df = create_df(spark, f"value {data_type}", [(value,) for value in expected])
        assert dict(df.select("value", column_fn(col("value"))).collect()) == expected

    return assert_maps


def test_strip_and_title_case_match_python(check):
    samples = [
        "",
        " \t\n",
        "\xa0a b　",
        "o'neil-x",
        "ZONE 2b/east",
        "éCOLE ñu",
        "亚太east",
        "ßa",
    ]
    samples += ["ǆungla", "ΟΔΟΣ β", "😀a", "a" + " " * 50_000 + "b"]
    check(text.strip, "string", {sample: sample.strip() for sample in samples})
    check(text.title_case, "string", {sample: sample.title() for sample in samples})


def test_standardizes_region_names(check):
    expected = {
        "\tNA\t": "North America",
        "NORTH AMERICA": "North America",
        "north  america": "North  America",
        "asia pacific": "APAC",
        "asia-pacific": "Asia-Pacific",
        " ": "",
        None: None,
    }
    check(text.standard_region, "string", expected)


def test_folding_ignores_case_accents_and_punctuation_but_not_script(check):
    expected = {
        "U.S.A.": "usa",
        " Việt Nam": "vietnam",
        "México": "mexico",
        "ไทย": "ไทย",
    }
    check(text.fold, "string", {**expected, "??": "??", None: None})


def test_only_exact_country_names_map_to_north_america(check):
    expected = {
        "USA": "North America",
        "Canada": "North America",
        "usa": "APAC",
        None: "APAC",
    }
    check(DEFAULT_RULES.region_of, "string", expected)


def test_delivery_without_a_target_is_not_on_time(check):
    expected = {"North America": 0, "APAC": 1, "Europe": 0, None: 0}
    check(lambda region: DEFAULT_RULES.on_time_flag(lit(8), region), "string", expected)


def test_rejects_calendar_start_after_end():
    with pytest.raises(ValueError, match="calendar_start"):
        Rules(calendar_start=date(2024, 1, 2), calendar_end=date(2024, 1, 1))


def test_clip_lower_preserves_null(check):
    check(numbers.clip_lower, "int", {-1: 0, 0: 0, 3: 3, None: None})


def test_rounds_half_away_from_zero_unless_strict(check):
    check(numbers.whole_number, "double", {12.5: 13, -2.5: -3, 0.49: 0, None: None})
    check(
        lambda value: numbers.whole_number(value, strict=True),
        "double",
        {12.0: 12, None: None},
    )
    with pytest.raises(SparkRuntimeException, match="not a whole number: 12.5"):
        check(
            lambda value: numbers.whole_number(value, strict=True), "double", {12.5: 13}
        )


def test_line_amount_is_null_on_overflow(check):
    price = lit(Decimal("5000000000000000.01"))
    expected = {-1: Decimal("-5000000000000000.01"), 2: None, None: None}
    check(lambda quantity: numbers.line_amount(quantity, price), "int", expected)


def test_weeks_start_on_sunday_and_on_new_year(check):
    expected = {
        date(2022, 1, 1): 1,
        date(2022, 1, 2): 2,
        date(2023, 1, 1): 1,
        date(2024, 12, 31): 53,
        date(2000, 12, 31): 54,
    }
    check(dates.week_number, "date", expected)


def test_date_dimension_matches_python_datetime(spark):
    def get_periods(day):
        return day.month, (day.month + 2) // 3, day.year

    expected, week = [], 0
    for day in (date(2019, 1, 1) + timedelta(offset) for offset in range(2557)):
        (month, quarter, year), day_of_year = get_periods(day), day.timetuple().tm_yday
        week = 1 if day_of_year == 1 else week + (day.isoweekday() == 7)
        before, after = get_periods(day - timedelta(1)), get_periods(day + timedelta(1))
        boundary_flags = [
            int(adjacent[i] != get_periods(day)[i])
            for i in range(3)
            for adjacent in (before, after)
        ]
        day_attrs = (
            int(f"{day:%Y%m%d}"),
            day,
            day.day,
            f"{day:%A}",
            day.isoweekday() % 7 + 1,
        )
        year_attrs = day_of_year, week, month, f"{day:%B}", quarter, year
        labels = f"{day:%Y-%m}", f"{year}-Q{quarter}"
        expected.append(
            (
                *day_attrs,
                *year_attrs,
                *labels,
                int(day.isoweekday() > 5),
                *boundary_flags,
            )
        )
    assert collect_sorted(build_date_dimension(spark)) == expected


def test_date_keys_round_trip(check):
    keys = {date(2024, 2, 29): 20240229, date(1999, 12, 31): 19991231, None: None}
    check(dates.date_key, "date", keys)
    check(dates.day_of_key, "int", {key: day for day, key in keys.items()})
    check(dates.month_label_of_key, "int", {20240229: "2024-02", None: None})


def test_split_fields_matches_strict_csv_parser(check):
    def parse_strict(line):
        """Parse a CSV line, returning None if the fields cannot be serialized back to it."""
        fields = next(csv.reader([line])) or [""]
        quoting_variants = [
            [
                '"' + field.replace('"', '""') + '"',
                *([] if {*field} & {*'",'} else [field]),
            ]
            for field in fields
        ]
        return fields if line in map(",".join, product(*quoting_variants)) else None

    lines = [
        "".join(chars) for length in range(7) for chars in product('a,"', repeat=length)
    ]
    lines.append('"' + 'x""' * 30_000 + '",y')
    check(
        csv_fields.split_fields, "string", {line: parse_strict(line) for line in lines}
    )


@pytest.mark.parametrize(
    "kind, fitting, misfitting",
    [
        (
            INT,
            {"-0": 0, "0" * 30 + "7": 7},
            ["", "+1", " 1", "1\n", "6.0", "٣", "2147483648"],
        ),
        (
            MONEY,
            {"-1.5": Decimal("-1.5"), "3": 3},
            ["1.", ".5", "1.234", "1e2", "1" + "0" * 16],
        ),
        (
            DAY,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-1-05", "0000-01-01", "2024"],
        ),
    ],
)
def test_parse_value_enforces_format_and_range(check, kind, fitting, misfitting):
    expected = {**fitting, **dict.fromkeys(misfitting)}
    check(lambda value: csv_fields.parse_value(value, kind), "string", expected)


def test_random_values_follow_expected_distributions(spark):
    rng = DeterministicRandom(1, "id")
    sample_df = spark.range(100_000).select(
        rng.unit("a").alias("a"),
        rng.unit("b").alias("b"),
        rng.integer("die", 1, 6).alias("die"),
        rng.choice("pick", ["x", "y"]).alias("pick"),
        rng.poisson("arrivals", 5).alias("arrivals"),
        rng.moment("seen", date(2024, 3, 9), date(2024, 3, 10)).alias("seen"),
    )
    sample = sample_df.toArrow().to_pandas()
    assert sample.a.corr(sample.b) == pytest.approx(0, abs=0.02)
    assert dict(sample.die.value_counts(normalize=True)) == pytest.approx(
        dict.fromkeys(range(1, 7), 1 / 6), abs=0.01
    )
    assert set(sample.pick) == {"x", "y"}
    assert (sample.arrivals.mean(), sample.arrivals.var()) == pytest.approx(
        (5, 5), abs=0.1
    )
    assert sample.seen.between(datetime(2024, 3, 9), datetime(2024, 3, 11)).all()
    assert sample.seen.dt.floor("h").nunique() >= 48
