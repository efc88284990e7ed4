"""Problems a capture would hit when storing its censuses, all reported at once.

The censuses are built with lenient labels: label rows are joined as they are,
so a code with two label rows doubles its groups, and a link kind without a
lookup row keeps a NULL label. Problems counted per census, as affected groups:

* 'null_total': numeric groups whose values are all NULL;
* 'missing_link_label': link groups whose kind has no lookup row;
* 'duplicate_label': groups using a code that has two label rows or more;
* 'duplicate_key': keys held by more than one row (dynamic links may repeat keys).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.operators import census, labels
from codecensus.operators.scope import State, stored_scope
from codecensus.sources import schemas
from codecensus.sources.model import Snapshot


def _problems(wide: DataFrame, snapshot: Snapshot, family) -> DataFrame:
    """(census, problem, n) of wide rows that hold `census`: one grouping by key feeds every count."""
    rows = labels.label_family(wide.where(F.col(census.value(0)) > 0), snapshot, family, strict=False)
    label_counts = [c for c in rows.columns if c.startswith("n_")]
    found = {"duplicate_label": reduce(lambda a, b: a | b, [F.col(c) > 1 for c in label_counts])}
    if family is schemas.NUMERIC_PROPERTY:
        found["null_total"] = F.col(census.total(0)).isNull()
    if "n_link_type_str" in rows.columns:
        found["missing_link_label"] = F.col("n_link_type_str") == 0
    # Groups of different raw codes may share a dynamic link's visible key.
    key = [*family.key, "prop"] if family is schemas.DYNAMIC_LINK else family.key
    groups = rows.groupBy("census", *key).agg(F.count(F.lit(1)).alias("copies"),
                                              *[F.bool_or(cond).alias(name) for name, cond in found.items()])
    counts = {name: F.count_if(F.col(name)) for name in found}
    counts["duplicate_key"] = F.count_if((F.col("copies") > 1) & (F.col("census") != schemas.DYNAMIC_LINK.name))
    return (groups.groupBy("census")
            .agg(F.array(*[F.struct(F.lit(name).alias("problem"), n.alias("n")) for name, n in counts.items()])
                 .alias("problems"))
            .select("census", F.inline("problems")))


def census_problems(snapshot: Snapshot, snap: int = 1) -> DataFrame:
    """(census, problem, n) with n above 0 for the censuses of snapshot `snap`."""
    states = [State("S", snap)]
    scope = stored_scope(snapshot, states)
    parts = [_problems(census.family_wide(snapshot, states, family, strict=False, scope=scope)
                       .withColumn("census", F.lit(family.name)), snapshot, family)
             for family in (schemas.OBJECT, schemas.STRING_PROPERTY, schemas.NUMERIC_PROPERTY)]
    links = census.all_links_wide(census.link_wide_by_code(snapshot, states, scope), len(states))
    parts.append(_problems(links, snapshot, schemas.DYNAMIC_LINK))
    return reduce(DataFrame.unionByName, parts).where(F.col("n") > 0)
