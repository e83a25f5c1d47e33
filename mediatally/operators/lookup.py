"""Apply manually maintained lookup tables: exact matches and ordered keyword rules.

A rule table has the columns ``rule_set``, ``rule_order``, ``match_text`` and ``mapped_to``. When several rules match,
the one with the lowest ``rule_order`` takes precedence.
"""

from collections.abc import Mapping
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from mediatally.functions.text import classify_substring
from mediatally.operators.joins import splittable
from mediatally.schema import column, quote, quote_names, require_columns

_RULE_COLUMNS = ("rule_order", "rule_set", "match_text", "mapped_to")
# Inlined keywords are evaluated sequentially on every row; above this limit, a join is faster.
_MAX_INLINE_KEYWORDS = 100


class Dictionaries:
    """Applies the rule sets of a rule table to other DataFrames.

    A table with at most ``max_inline_rules`` rules is collected once and inlined into the query to avoid a shuffle.
    Larger tables are joined instead, with the same result.
    """

    def __init__(self, rules: DataFrame, max_inline_rules: int = 2_000) -> None:
        require_columns(rules, _RULE_COLUMNS, "the rule table")
        self._rules = rules.select(*_RULE_COLUMNS)
        self._max_inline_rules = max_inline_rules

    def look_up(
        self, df: DataFrame, rule_set: str, source: str, target: str
    ) -> DataFrame:
        """Add the label of the first rule whose ``match_text`` equals the source column, or null if none matches."""
        if self._inline_rules is None:
            grouped_rules = self._set(rule_set).groupBy(
                F.col("match_text").alias("_key")
            )
            labels = splittable(
                grouped_rules.agg(F.min_by("mapped_to", "rule_order").alias(target))
            )
        else:
            label_by_text = self._first_labels(rule_set)
            schema = pa.schema({"_key": pa.string(), target: pa.string()})
            table = pa.table(
                [list(label_by_text), list(label_by_text.values())], schema=schema
            )
            labels = F.broadcast(df.sparkSession.createDataFrame(table))
        return df.join(labels, column(source) == F.col("_key"), "left").drop("_key")

    def map_keywords(
        self, df: DataFrame, source: str, targets: Mapping[str, str]
    ) -> DataFrame:
        """For each target column and its rule set, add the label of the first rule matching the lowercased source.

        A rule matches if the text contains its keyword. If none does, text that is already a label in the rule set is
        kept, and any other text maps to an empty string.
        """
        for target, rule_set in targets.items():
            can_inline = (
                self._inline_rules is not None
                and len(self._first_labels(rule_set)) <= _MAX_INLINE_KEYWORDS
            )
            apply_rules = self._inline_keywords if can_inline else self._join_keywords
            df = apply_rules(df, rule_set, source, target)
        return df

    @cached_property
    def _inline_rules(self) -> list[Row] | None:
        rules = self._rules.take(self._max_inline_rules + 1)
        return sorted(rules) if len(rules) <= self._max_inline_rules else None

    def _set(self, rule_set: str) -> DataFrame:
        return self._rules.filter(F.col("rule_set") == rule_set)

    def _first_labels(self, rule_set: str) -> dict[str, str]:
        labels: dict[str, str] = {}
        for rule in self._inline_rules:
            if rule.rule_set == rule_set:
                labels.setdefault(rule.match_text, rule.mapped_to)
        return labels

    def _inline_keywords(
        self, df: DataFrame, rule_set: str, source: str, target: str
    ) -> DataFrame:
        text = F.col("_text")
        is_label = text.isin(
            [rule.mapped_to for rule in self._inline_rules if rule.rule_set == rule_set]
        )
        label = classify_substring(
            text, self._first_labels(rule_set), F.when(is_label, text).otherwise("")
        )
        return (
            df.withColumn("_text", F.lower(quote(source)))
            .withColumn(target, label)
            .drop("_text")
        )

    def _join_keywords(
        self, df: DataFrame, rule_set: str, source: str, target: str
    ) -> DataFrame:
        """Explode each distinct text into substrings of every keyword length and equi-join them to the rules."""
        rules = self._set(rule_set)
        lowercased = df.withColumn("_text", F.lower(quote(source)))
        texts = lowercased.select("_text").distinct()
        keyword_lengths = rules.agg(F.collect_set(F.length("match_text"))).scalar()
        substrings = (
            texts.withColumn("_lengths", keyword_lengths)
            .selectExpr("_text", "explode(_lengths) AS _length")
            .filter("_length <= length(_text)")
            .selectExpr(
                "_text",
                "_length",
                "explode(sequence(1, length(_text) - _length + 1)) AS _start",
            )
            .selectExpr("_text", "substring(_text, _start, _length) AS match_text")
        )
        matches = (
            substrings.join(rules, "match_text")
            .groupBy("_text")
            .agg(F.min_by("mapped_to", "rule_order").alias("_hit"))
        )
        labels = rules.selectExpr(
            "mapped_to AS _text", "mapped_to AS _label"
        ).distinct()
        label = F.when(
            F.col("_text").isNotNull(), F.coalesce("_hit", "_label", F.lit(""))
        )
        joined = lowercased.join(
            splittable(matches.join(labels, "_text", "full")), "_text", "left"
        )
        return joined.withColumn(target, label).select(
            *quote_names(dict.fromkeys([*df.columns, target]))
        )
