"""Data quality rules, with helpers to count, drop, quarantine or abort on violations."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps rule names to conditions. A row passes only if the condition is true, so null counts as a failure.
Rules = Mapping[str, Column]


class RuleViolation(Exception):
    """Raised when a load contains rows that violate a fatal rule."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        super().__init__(
            "; ".join(
                f"rule {rule} failed for {n} rows"
                for rule, n in self.violations.items()
            )
        )


def _violates_rule(condition: Column) -> Column:
    return ~F.coalesce(condition, F.lit(False))


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that satisfy every rule."""
    return df.filter(reduce(and_, rules.values()))


def filter_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate any rule, adding the sorted, comma-separated rule names as `failed_rules`."""
    failed_rules = F.concat_ws(
        ",", *(F.when(_violates_rule(rules[name]), name) for name in sorted(rules))
    )
    return df.filter(_violates_rule(reduce(and_, rules.values()))).withColumn(
        "failed_rules", failed_rules
    )


def count_rule_results(
    df: DataFrame, rules: Rules, by: Sequence[str] = ()
) -> DataFrame:
    """Count passes and failures per `rule_name` and group, evaluating the rules independently in a single scan."""
    rule_results = (
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(_violates_rule(condition)).alias("n_failed"),
        )
        for name, condition in rules.items()
    )
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("n_rows"), F.array(*rule_results).alias("verdicts"))
        .select(*by, "n_rows", F.inline("verdicts"))
        .select(
            "rule_name",
            *by,
            (F.col("n_rows") - F.col("n_failed")).alias("n_passed"),
            "n_failed",
            F.try_divide("n_failed", "n_rows").alias("fail_rate"),
        )
    )


def enforce_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Return `df` if every row satisfies the rules; otherwise raise `RuleViolation` before anything is written."""
    failure_counts = df.agg(
        *(
            F.count_if(_violates_rule(condition)).alias(name)
            for name, condition in rules.items()
        )
    ).first()
    violations = {
        name: count for name, count in failure_counts.asDict().items() if count
    }
    if violations:
        raise RuleViolation(violations)
    return df
