"""Validation rules for stored reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, isnull

from beatbook.functions.dates import is_valid_hhmm, parse_day
from beatbook.functions.places import has_valid_coordinates
from beatbook.sources.outputs import VersionedOutput, write_metrics, write_table
from beatbook.sources.workspace import with_observation


def _violation_conditions() -> dict[str, Column]:
    """Map each row-level rule to its violation condition. A null violates the rule for its column."""
    return {
        "date_occ": isnull("occurred"),
        "date_rptd": isnull("reported"),
        "date_order": expr("reported < occurred"),
        "time": ~is_valid_hhmm(),
        "age": expr("(vict_age BETWEEN 0 AND 110) IS NOT TRUE"),
        "coordinates": ~has_valid_coordinates(),
        "crime_code": isnull("code_listed"),
        "district": isnull("district_listed"),
    }


def find_violations(
    incidents: DataFrame, crime_codes: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return one row per report number and violated ``rule``, with the count of violating rows.

    In addition to the row-level rules, the ``repeated`` uniqueness rule flags every row of a duplicated report number.
    """
    conditions = _violation_conditions()
    district_keys = ["rpt_dist_no", "area"]
    enriched = (
        incidents.join(
            crime_codes.selectExpr("crm_cd", "true AS code_listed"), "crm_cd", "left"
        )
        .join(
            districts.selectExpr(*district_keys, "true AS district_listed"),
            district_keys,
            "left",
        )
        .withColumns(
            {"occurred": parse_day("date_occ"), "reported": parse_day("date_rptd")}
        )
    )
    violation_counts = enriched.groupBy("dr_no").agg(
        *(count_if(condition).alias(rule) for rule, condition in conditions.items()),
        expr("IF(count(*) > 1, count(*), 0) AS repeated"),
    )
    return violation_counts.unpivot("dr_no", None, "rule", "n_rows").where("n_rows > 0")


def publish_violations(violations: DataFrame, output: str) -> DataFrame:
    """Publish the result of `find_violations`, with report and row counts per rule (including zeros) in ``totals.json``."""
    rules = [*_violation_conditions(), "repeated"]
    violations, observation = with_observation(
        violations,
        **{f"reports_{rule}": f"count_if(rule = '{rule}')" for rule in rules},
        **{
            f"rows_{rule}": f"coalesce(sum(IF(rule = '{rule}', n_rows, 0)), 0)"
            for rule in rules
        },
    )
    with VersionedOutput(violations.sparkSession, output).publish() as folder:
        stored = write_table(violations, f"{folder}/violations")
        metrics = observation.get
        rule_totals = {
            rule: {
                "n_reports": metrics[f"reports_{rule}"],
                "n_rows": metrics[f"rows_{rule}"],
            }
            for rule in rules
        }
        write_metrics(violations.sparkSession, f"{folder}/totals.json", rule_totals)
    return stored
