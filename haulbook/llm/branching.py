"""What the branches at one node of a path tree are called in its templates. The labels decide at every step.

1. A well labelled branch keeps its segment, numbers and all.
2. In any other, numbers become `*`. Those that begin with the same digit keep it, as in `1*`, if together they are
   well labelled and differ significantly from all of their shape.
3. Of the resulting names, a crowd of thinly labelled ones is a variable, such as a user name, and becomes `*`.
4. The well labelled ones are taken in order of their share of blocked labels, and each joins the group before it unless
   it differs significantly. A group is called `{first..last}`.

`names` applies these rules to a node in memory, and `name_all` to nodes with any number of branches.
"""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.frames import checkpoint
from haulbook.llm.tasks import Columns, map_partitions
from haulbook.operators.joins import allow_skew_join

NODE_KEY = ["host", "template"]
LABEL_COUNT_AGGS = ("sum(labelled) AS labelled", "sum(blocked) AS blocked")

# The 1% critical value of chi-squared with one degree of freedom.
_CRITICAL_CHI_SQUARED = 6.635
_NUMBER = re.compile("([0-9])[0-9]*")


class LabelCounts(NamedTuple):
    labelled: int
    blocked: int

    @property
    def share(self) -> float:
        return self.blocked / self.labelled


class _SiblingGroup(NamedTuple):
    """Some well labelled names: their labels, the most that any one has, and the first and the last of them."""

    share: float
    labelled: int
    blocked: int
    largest: int
    first: str
    last: str

    @classmethod
    def of(cls, parts: Iterable[_SiblingGroup]) -> _SiblingGroup:
        _, labelled, blocked, largest, firsts, lasts = zip(*parts, strict=True)
        return cls(
            sum(blocked) / sum(labelled),
            sum(labelled),
            sum(blocked),
            max(largest),
            min(firsts),
            max(lasts),
        )

    def differs_from(self, other: _SiblingGroup) -> bool:
        """A two-sample test at the sizes of single branches, as those pooled for their likeness prove nothing more."""
        share = (self.share * self.largest + other.share * other.largest) / (
            self.largest + other.largest
        )
        variance = share * (1 - share) * (1 / self.largest + 1 / other.largest)
        return (self.share - other.share) ** 2 > _CRITICAL_CHI_SQUARED * variance


def sum_labels_by_key(
    items: Iterable[tuple[Hashable, LabelCounts]],
) -> dict[Hashable, LabelCounts]:
    """The sum of the labels under each key."""
    totals = {}
    for key, (labelled, blocked) in items:
        so_far = totals.get(key, (0, 0))
        totals[key] = LabelCounts(so_far[0] + labelled, so_far[1] + blocked)
    return totals


def _assign_group_names(peers: Iterable[_SiblingGroup]) -> dict[float, str]:
    """The name of the group that each share ends up in."""
    groups: list[_SiblingGroup] = []
    group_of = {}
    for share, equals in groupby(sorted(peers), key=lambda some: some.share):
        newcomers = _SiblingGroup.of(equals)
        joins = groups and not groups[-1].differs_from(newcomers)
        groups.append(
            _SiblingGroup.of([groups.pop(), newcomers]) if joins else newcomers
        )
        group_of[share] = len(groups) - 1
    names = [
        group.first if group.first == group.last else f"{{{group.first}..{group.last}}}"
        for group in groups
    ]
    return {share: names[group] for share, group in group_of.items()}


def _assign_group_names_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for node in (row for batch in batches for row in batch.to_pylist()):
        names = _assign_group_names(_SiblingGroup(**some) for some in node["peers"])
        yield {key: [node[key]] * len(names) for key in NODE_KEY} | {
            "share": list(names),
            "group": list(names.values()),
        }


@dataclass(frozen=True)
class BranchingPolicy:
    """A branch is well labelled from `min_labels` labels on, and `min_variants` others make a variable."""

    min_labels: int = 10
    min_variants: int = 8

    def __post_init__(self) -> None:
        if self.min_labels < 1:
            raise ValueError("min_labels must be at least 1")

    def names(self, branches: Mapping[str, LabelCounts]) -> dict[str, str]:
        """The name for each segment of one node."""
        thin = [
            segment
            for segment, labels in branches.items()
            if labels.labelled < self.min_labels
        ]
        forms = {
            segment: (_NUMBER.sub("*", segment), _NUMBER.sub(r"\1*", segment))
            for segment in thin
        }
        by_form = sum_labels_by_key(
            (forms[segment], branches[segment]) for segment in thin
        )
        by_shape = sum_labels_by_key(
            (shape, labels) for (shape, _), labels in by_form.items()
        )
        chosen = {
            form: form[self._stands_out(labels, by_shape[form[0]])]
            for form, labels in by_form.items()
        }
        patterns = {
            segment: chosen[forms[segment]] if segment in forms else segment
            for segment in branches
        }

        by_pattern = sum_labels_by_key(
            (patterns[segment], labels) for segment, labels in branches.items()
        )
        solid = {
            pattern: labels
            for pattern, labels in by_pattern.items()
            if labels.labelled >= self.min_labels
        }
        groups = _assign_group_names(
            _SiblingGroup(own.share, *own, own.labelled, pattern, pattern)
            for pattern, own in solid.items()
        )
        is_variable = len(by_pattern) - len(solid) >= self.min_variants
        names = {pattern: "*" if is_variable else pattern for pattern in by_pattern}
        names |= {pattern: groups[labels.share] for pattern, labels in solid.items()}
        return {segment: names[pattern] for segment, pattern in patterns.items()}

    def name_all(self, branches: DataFrame) -> DataFrame:
        """`NODE`, `segment` and `name` for `branches` (`NODE`, `segment`, `labelled`, `blocked`).

        Only a node's distinct shares meet in a task. A billion labels make for at most about a million of those.
        """
        branches = checkpoint(self._with_patterns(branches))
        share = f"IF(labelled >= {self.min_labels}, blocked / labelled, NULL) AS share"
        patterns = checkpoint(
            branches.groupBy(*NODE_KEY, "pattern")
            .agg(*map(F.expr, LABEL_COUNT_AGGS))
            .selectExpr("*", share)
        )
        extremes = (
            "max(labelled) AS largest",
            "min(pattern) AS first",
            "max(pattern) AS last",
        )
        peers = (
            patterns.where("share IS NOT NULL")
            .groupBy(*NODE_KEY, "share")
            .agg(*map(F.expr, (*LABEL_COUNT_AGGS, *extremes)))
        )
        by_node = peers.groupBy(NODE_KEY).agg(
            F.collect_list(F.struct(*_SiblingGroup._fields)).alias("peers")
        )
        schema = "host string, template string, share double, group string"
        groups = map_partitions(by_node, _assign_group_names_by_node, schema)
        variants = patterns.groupBy(NODE_KEY).agg(
            F.count_if(F.isnull("share")).alias("variants")
        )
        return (
            branches.join(
                patterns.select(*NODE_KEY, "pattern", "share"), [*NODE_KEY, "pattern"]
            )
            .join(allow_skew_join(variants, "host"), NODE_KEY)
            .join(groups, [*NODE_KEY, "share"], "left")
            .selectExpr(
                *NODE_KEY,
                "segment",
                f"coalesce(group, IF(variants >= {self.min_variants}, '*', pattern)) AS name",
            )
        )

    def _stands_out(self, labels: LabelCounts, pool: LabelCounts) -> bool:
        if labels.labelled < self.min_labels:
            return False
        excess = (labels.share - pool.share) ** 2 * labels.labelled
        return excess > _CRITICAL_CHI_SQUARED * pool.share * (1 - pool.share)

    def _with_patterns(self, branches: DataFrame) -> DataFrame:
        is_thin = f"labelled < {self.min_labels}"
        form = [*NODE_KEY, "shape", "lead"]
        shape, lead = (
            F.regexp_replace("segment", _NUMBER.pattern, wildcard)
            for wildcard in ("*", "$1*")
        )
        thin = branches.where(is_thin).withColumns({"shape": shape, "lead": lead})
        by_form = thin.groupBy(form).agg(*map(F.expr, LABEL_COUNT_AGGS))
        by_shape = thin.groupBy(form[:-1]).agg(
            F.expr("try_divide(sum(blocked), sum(labelled)) AS pool")
        )
        excess = "pow(try_divide(blocked, labelled) - pool, 2) * labelled"
        differs = f"{excess} > {_CRITICAL_CHI_SQUARED}D * pool * (1 - pool)"
        chosen = by_form.join(allow_skew_join(by_shape, "shape"), form[:-1]).selectExpr(
            *form, f"IF(NOT {is_thin} AND {differs}, lead, shape) AS pattern"
        )
        kept = branches.where(f"NOT {is_thin}").withColumn("pattern", F.col("segment"))
        return kept.unionByName(
            thin.join(allow_skew_join(chosen, "lead"), form).drop("shape", "lead")
        )
