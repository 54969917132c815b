"""URL filtering with per-host path templates learned from labelled examples.

Each host's paths form a tree, which is generalised top-down by the rules in `branching`. Branches assigned the same
name have their subtrees merged for the next level. A template's purity is its fraction of blocked labels, smoothed
towards its parent's, so a few labels cannot cause a rejection and an unlabelled branch inherits its parent's purity.

Nodes with many paths are expanded one level at a time by grouping and joining pre-aggregated rows, so a large host is
never loaded into a single task. A subtree that fits in one task is processed there to its full depth.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.branching import (
    NODE_KEY,
    LABEL_COUNT_AGGS,
    BranchingPolicy,
    LabelCounts,
    sum_labels_by_key,
)
from haulbook.llm.frames import checkpoint, checkpoint_and_count
from haulbook.llm.tasks import Columns, map_groups
from haulbook.operators.edits import union_all
from haulbook.operators.joins import broadcast_within_limit, allow_skew_join

_DEFAULT_PURITY = 0.5
_SCORED_COLUMNS = ["host", "path", "template", "purity"]


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase A-Z. Empty if there is no host."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is no path."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class Rule:
    """A manual block or allow rule for URLs on a host or its subdomains whose path starts with `path`."""

    host: str
    path: str
    blocked: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def match_longest_rule(url: Column, rules: Iterable[Rule]) -> Column:
    """Return a (`name`, `blocked`) struct for the longest matching rule, or null. Block rules take priority in ties."""
    dotted_host = F.concat(F.lit("."), extract_host(url))
    path = extract_path(url)
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.blocked).alias("blocked")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.name), rule.blocked), reverse=True
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, blocked: boolean>")
    )


@dataclass(frozen=True)
class TemplateTree:
    """Generalises paths into templates and scores them.

    The parent's purity is a prior with the weight of `smoothing` labels. Templates with a purity of at least
    `reject_at` are rejected. Subtrees of up to `task_paths` distinct paths are processed in a single task; this
    threshold does not affect the result.
    """

    branching: BranchingPolicy = BranchingPolicy()
    smoothing: float = 8.0
    reject_at: float = 0.9
    task_paths: int = 10_000

    def learn(self, examples: DataFrame) -> Templates:
        """Learn templates for all URLs in `examples` (`url`, `blocked`), where `blocked` is null for unlabelled URLs.

        Duplicate rows are counted and path depth is unlimited. Null and malformed URLs are grouped under an empty
        host and path. Other columns are ignored, and an empty table produces no templates.
        """
        paths = examples.groupBy(*_extract_host_and_path(F.col("url"))).agg(
            F.count("blocked").alias("labelled"), F.count_if("blocked").alias("blocked")
        )
        paths = checkpoint(
            paths.selectExpr("*", "'' AS template", f"{_DEFAULT_PURITY}D AS prior")
        )
        results = []
        for depth in count():
            nodes = paths.groupBy(NODE_KEY).agg(
                *map(
                    F.expr, (*LABEL_COUNT_AGGS, "max(prior) AS prior", "count(*) AS n")
                )
            )
            purity = self._smoothed(
                LabelCounts(F.col("labelled"), F.col("blocked")), F.col("prior")
            ).alias("purity")
            large_nodes, large_count = checkpoint_and_count(
                nodes.where(F.col("n") > self.task_paths).select(*NODE_KEY, purity)
            )
            large_nodes = broadcast_within_limit(large_nodes, large_count)
            small_subtrees = paths.join(large_nodes, NODE_KEY, "left_anti").withColumn(
                "subtree", F.xxhash64(*NODE_KEY)
            )
            schema = "host string, path string, template string, purity double"
            results.append(
                map_groups(
                    small_subtrees,
                    ["subtree"],
                    partial(self._finish, depth=depth),
                    schema,
                    order=NODE_KEY,
                )
            )
            if not large_count:
                break
            paths = paths.join(large_nodes, NODE_KEY).withColumn(
                "segment", F.get(F.split("path", "/", depth + 3), depth + 1)
            )
            results.append(paths.where("segment IS NULL").select(_SCORED_COLUMNS))
            paths = checkpoint(self._descend(paths.where("segment IS NOT NULL")))
        return Templates(
            union_all(results).withColumn("rejected", F.col("purity") >= self.reject_at)
        )

    def _smoothed(self, labels: LabelCounts, prior: float | Column) -> float | Column:
        return (labels.blocked + self.smoothing * prior) / (
            labels.labelled + self.smoothing
        )

    def _descend(self, paths: DataFrame) -> DataFrame:
        """Append the branch name of each path's `segment` to its `template`."""
        branches = checkpoint(
            paths.groupBy(*NODE_KEY, "segment").agg(*map(F.expr, LABEL_COUNT_AGGS))
        )
        return paths.join(
            allow_skew_join(self.branching.name_all(branches), "segment"),
            [*NODE_KEY, "segment"],
        ).selectExpr(
            "host",
            "path",
            "labelled",
            "blocked",
            "template || '/' || name AS template",
            "purity AS prior",
        )

    def _finish(
        self, batch: pa.RecordBatch, _: np.ndarray, depth: int
    ) -> Iterator[Columns]:
        columns = batch.to_pydict()
        scored = {"template": [None] * len(batch), "purity": [None] * len(batch)}
        segments = [path.split("/")[1:] for path in columns["path"]]
        labels = list(map(LabelCounts, columns["labelled"], columns["blocked"]))
        nodes = list(zip(columns["host"], columns["template"], strict=True))
        subtrees = (
            list(rows) for _, rows in groupby(range(len(batch)), nodes.__getitem__)
        )
        stack = [
            (rows, depth, columns["template"][rows[0]], columns["prior"][rows[0]])
            for rows in subtrees
        ]
        while stack:
            rows, level, template, prior = stack.pop()
            purity = self._smoothed(
                sum_labels_by_key((template, labels[row]) for row in rows)[template],
                prior,
            )
            next_segments = {
                row: segments[row][level] for row in rows if len(segments[row]) > level
            }
            names, children = (
                self.branching.names(
                    sum_labels_by_key(
                        (next_segments[row], labels[row]) for row in next_segments
                    )
                ),
                {},
            )
            for row in rows:
                if row in next_segments:
                    children.setdefault(names[next_segments[row]], []).append(row)
                else:
                    scored["template"][row], scored["purity"][row] = template, purity
            stack += [
                (child_rows, level + 1, f"{template}/{name}", purity)
                for name, child_rows in children.items()
            ]
        yield {"host": batch["host"], "path": batch["path"], **scored}


def _extract_host_and_path(url: Column) -> tuple[Column, Column]:
    url = F.make_valid_utf8(url)
    return extract_host(url).alias("host"), extract_path(url).alias("path")


@dataclass(frozen=True)
class Templates:
    """Learned templates. `table` holds `template`, `purity` and `rejected` for each observed `host` and `path`."""

    table: DataFrame

    def judge(self, pages: DataFrame) -> DataFrame:
        """Score each row of `pages` (`url`), returning `page`, `template`, `purity` and `rejected`.

        `page` is the original row as a struct. A URL whose path was not among the examples has no template and is not
        rejected. Examples may be unlabelled, so include every URL to be scored when learning the templates.
        """
        keyed_pages = pages.select(
            F.struct("*").alias("page"), *_extract_host_and_path(F.col("url"))
        )
        scored = keyed_pages.join(self.table, ["host", "path"], "left")
        return scored.selectExpr(
            "page", "template", "purity", "coalesce(rejected, false) AS rejected"
        )
