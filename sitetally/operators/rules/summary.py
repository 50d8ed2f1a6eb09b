"""Batch rule evaluation. Violations are aggregated per dataset without being collected."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.functions.money import zero_if_null, sum_where
from sitetally.ledgers import BUDGET_LINE_KEY, Ledgers
from sitetally.operators.joins import union_by_name
from sitetally.operators.rules.rule import Rule
from sitetally.settings import Settings


def _group_rules_by_dataset(
    ledgers: Ledgers, settings: Settings, rules: Sequence[Rule]
) -> Iterator[tuple[DataFrame, dict[int, Rule]]]:
    """Yield each distinct dataset with its rules, keyed by their 1-based position in `rules`."""
    rules_by_dataset = defaultdict(dict)
    for rule_id, rule in enumerate(rules, start=1):
        rules_by_dataset[rule.subject][rule_id] = rule
    for build_dataset, dataset_rules in rules_by_dataset.items():
        yield build_dataset(ledgers, settings), dataset_rules


def _label_columns(rule: Rule) -> list[Column]:
    return [F.lit(rule.name).alias("rule"), F.lit(rule.category).alias("category")]


def _rule_result_struct(rule_id: int, rule: Rule) -> Column:
    exposure = zero_if_null(F.sum(F.when(rule.violated, rule.exposure_cr())))
    count = zero_if_null(
        F.sum(F.when(rule.violated, 1 if rule.weight is None else rule.weight))
    )
    return F.struct(
        F.lit(rule_id).alias("id"),
        *_label_columns(rule),
        count.alias("violation_count"),
        F.bround(exposure, 2).cast("decimal(12,2)").alias("exposure_cr_inr"),
    )


def _violates_any(rules: dict[int, Rule]) -> Column:
    """OR the rule predicates into one filter that Spark can push down into scans and joins."""
    return reduce(or_, (rule.violated for rule in rules.values()))


def exception_summary(
    ledgers: Ledgers, settings: Settings, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule with its violation count and exposure, including passing rules.

    Exposure is summed from the values in the rule's violation report so that the two reconcile,
    and is then rounded half to even.
    """
    results = []
    summary_rules = [rule.in_summary or rule for rule in rules]
    for df, dataset_rules in _group_rules_by_dataset(ledgers, settings, summary_rules):
        result_array = F.array(
            *(
                _rule_result_struct(rule_id, rule)
                for rule_id, rule in dataset_rules.items()
            )
        )
        totals = df.filter(_violates_any(dataset_rules)).agg(
            result_array.alias("outcomes")
        )
        results.append(totals.select(F.inline("outcomes")))
    return union_by_name(results).withColumns(
        {
            "status": F.when(F.col("violation_count") > 0, "FAIL").otherwise("PASS"),
            "run_date": F.lit(settings.as_of),
        }
    )


def summarize_rule(
    violations: DataFrame,
    name: str,
    category: str,
    exposure: str | None,
    settings: Settings,
) -> DataFrame:
    """Return a single summary row for a DataFrame of violations."""
    rule = Rule.of_rows(name, category, violations, exposure)
    return exception_summary(Ledgers.of({}), settings, [rule]).drop("id")


def _log_entry_struct(rule: Rule, available_columns: Sequence[str]) -> Column:
    def to_string_or_null(name: str | None) -> Column:
        return (F.col(name) if name in available_columns else F.lit(None)).cast(
            "string"
        )

    entry = F.struct(
        *_label_columns(rule),
        *(to_string_or_null(name).alias(name) for name in BUDGET_LINE_KEY),
        to_string_or_null(rule.record_id).alias("record_id"),
        rule.exposure_cr().cast("decimal(38,4)").alias("exposure_cr"),
    )
    return F.when(rule.violated, entry)


def exception_log(
    ledgers: Ledgers, settings: Settings, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per record and violated rule."""
    entries = []
    for df, dataset_rules in _group_rules_by_dataset(ledgers, settings, rules):
        entry_structs = [
            _log_entry_struct(rule, df.columns) for rule in dataset_rules.values()
        ]
        entries.append(
            df.filter(_violates_any(dataset_rules)).select(
                F.inline(F.array(*entry_structs))
            )
        )
    return (
        union_by_name(entries)
        .filter(F.isnotnull("rule"))
        .withColumn("run_date", F.lit(settings.as_of))
    )


def bind_rules_to_log(rules: Sequence[Rule], log: DataFrame) -> list[Rule]:
    """Return rules summarised from their stored `exception_log`. Rule names must be unique."""

    def get_log(ledgers: Ledgers, settings: Settings) -> DataFrame:
        return log

    overrides = {"exposure": "exposure_cr", "figures": {}}
    return [
        rule.summarised_over(get_log, violated=F.col("rule") == rule.name, **overrides)
        for rule in rules
    ]


def exception_movement(previous_log: DataFrame, current_log: DataFrame) -> DataFrame:
    """Compare two run logs and classify each exception as `new`, `resolved`, `changed` or `same`.

    Exceptions are keyed by rule and record. Invoices with the same number and line are grouped.
    """
    logs = {"before": previous_log, "after": current_log}
    aggregations = []
    for side in logs:
        in_run = F.col("side") == side
        exposure = zero_if_null(F.sum(F.when(in_run, F.col("exposure_cr"))))
        aggregations.append(F.count_if(in_run).alias(f"violations_{side}"))
        aggregations.append(exposure.alias(f"exposure_{side}_cr"))
    same_count = F.col("violations_before") == F.col("violations_after")
    same_exposure = F.col("exposure_before_cr") == F.col("exposure_after_cr")
    movement = (
        F.when(F.col("violations_before") == 0, "new")
        .when(F.col("violations_after") == 0, "resolved")
        .when(same_count & same_exposure, "same")
        .otherwise("changed")
    )
    return (
        union_by_name(log.withColumn("side", F.lit(side)) for side, log in logs.items())
        .groupBy("rule", "category", *BUDGET_LINE_KEY, "record_id")
        .agg(*aggregations)
        .withColumn("movement", movement)
    )


def failed_rules(summary: DataFrame) -> DataFrame:
    """Filter a summary to the rules that have violations."""
    failed_df = summary.filter(F.col("status") == "FAIL")
    return failed_df.select("category", "rule", "violation_count", "exposure_cr_inr")


def run_totals(summary: DataFrame) -> DataFrame:
    """Aggregate a summary to one row. A record's exposure is counted once per violated rule."""
    is_failed = F.col("status") == "FAIL"
    return summary.agg(
        F.max("run_date").alias("run_date"),
        F.count_if(~is_failed).alias("rules_passed"),
        F.count_if(is_failed).alias("rules_failed"),
        sum_where(is_failed, "exposure_cr_inr").alias("total_exposure_cr"),
    )
