"""The physical plans stay JVM-side and take the intended shape."""

from airshed.functions.messages import decode_readings
from airshed.operators import readings, reports, summaries
from airshed.sources.tables import read_messages, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python(spark, data_dir):
    daily = read_table(spark, f"{data_dir}/sf0.001", "daily_summary")
    for name in ["city_pollutant_totals", "top_cities", "county_pollutant_range",
                 "county_running_average"]:
        text = plan(getattr(reports, name)(daily))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_top_k_is_a_take_ordered(spark, data_dir):
    daily = read_table(spark, f"{data_dir}/sf0.001", "daily_summary")
    for build in (reports.top_cities, reports.top_location, reports.top_years):
        assert "TakeOrderedAndProject" in plan(build(daily))


def test_range_report_has_no_window(spark, data_dir):
    daily = read_table(spark, f"{data_dir}/sf0.001", "daily_summary")
    text = plan(reports.county_pollutant_range(daily))
    assert "Window" not in text
    assert "HashAggregate" in text or "SortAggregate" in text


def test_scans_read_only_needed_columns(spark, data_dir):
    daily = read_table(spark, f"{data_dir}/sf0.001", "daily_summary")
    text = plan(reports.city_pollutant_totals(daily))
    schema = text.split("ReadSchema: struct<")[1].split(">")[0]
    fields = sorted(f.split(":")[0] for f in schema.split(","))
    assert fields == ["city_name", "first_max_value", "parameter_name"]


def test_filters_reach_the_scan(spark, data_dir):
    daily = read_table(spark, f"{data_dir}/sf0.001", "daily_summary")
    df = summaries.monthly_city_average(daily.where("state_code = '16'"))
    assert "PushedFilters: [IsNotNull(state_code), EqualTo(state_code,16)]" in plan(df)


def test_decoding_is_jvm_side(spark, data_dir):
    messages = read_messages(spark, f"{data_dir}/sf0.001")
    text = plan(readings.stream_peak(decode_readings(messages)))
    assert "Python" not in text and "BatchEval" not in text
