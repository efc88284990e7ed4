"""Label joins: type names, property names and link-kind names for census rows.

Labels are attached after aggregation, when a census has one row per group, so
both join sides are small and adaptive execution broadcasts them by their
measured size. Matching is on codes; groups whose type or property has no label
row vanish silently.

Strict mode (the default) turns a code with two label rows, and a link kind in
use without exactly one lookup row, into a job failure that names the code.
Lenient mode joins the label rows as they are (two label rows double a group)
and keeps the number of label rows found in `n_<label>` columns, so that a
pre-write check can report every problem at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codecensus.functions.constants import UNNAMED_LINK_KIND
from codecensus.sources import schemas
from codecensus.sources.model import Snapshot


def _lookup(table: DataFrame, codes: list[str], labels: list[str], strict: bool, tag: str) -> DataFrame:
    """Lookup rows renamed `<tag>_<column>`, with their count per code in `<tag>_n`.
    Strict lookups hold one row per code."""
    if strict:
        out = table.groupBy(*codes).agg(F.count(F.lit(1)).alias("_n"), *[F.min(c).alias(c) for c in labels])
    else:
        out = table.select(*codes, *labels, F.count(F.lit(1)).over(Window.partitionBy(*codes)).alias("_n"))
    return out.select(*[F.col(c).alias(f"{tag}_{c}") for c in codes + labels], F.col("_n").alias(f"{tag}_n"))


def _code_text(cols: list[str]) -> Column:
    parts = []
    for c in cols:
        if parts:
            parts.append(F.lit(","))
        parts.append(F.coalesce(F.col(c).cast("string"), F.lit("NULL")))
    return F.concat(F.lit("("), *parts, F.lit(")"))


def _fail_where(rows: DataFrame, cond: Column, message: str, codes: list[str]) -> DataFrame:
    """`rows`, failing the job if `cond` holds for any. As a filter, the check
    runs whichever columns are read later."""
    return rows.where(F.when(cond, F.raise_error(F.concat(F.lit(message + " "), _code_text(codes))).cast("boolean"))
                      .otherwise(True))


def label_types(df: DataFrame, snapshot: Snapshot, code: str, name: str,
                language: str | None = None, strict: bool = True) -> DataFrame:
    """Add the objtypstr label of `code` as `name` (and its language as `language`).

    Rows whose code has no label row are dropped.
    """
    tag = f"_{name}"
    lookup = _lookup(snapshot.objtypstr, ["objtyp"], ["objtypstr", "lngstr"], strict, tag)
    joined = df.join(lookup, df[code] == lookup[f"{tag}_objtyp"], "inner")
    label, lang, n = F.col(f"{tag}_objtypstr"), F.col(f"{tag}_lngstr"), F.col(f"{tag}_n")
    if strict:
        joined = _fail_where(joined, n > 1, "object type has more than one label row:", [code])
    out = [F.col(c) for c in df.columns] + [label.alias(name)]
    if language:
        out.append(lang.alias(language))
    if not strict:
        out.append(n.alias(f"n_{name}"))
    return joined.select(*out)


def label_properties(df: DataFrame, snapshot: Snapshot, strict: bool = True) -> DataFrame:
    """Add `prop_type_str` for (prop_type, prop_sub_type); unlabelled kinds are dropped."""
    tag = "_prop"
    lookup = _lookup(snapshot.objdscref, ["inftyp", "infsubtyp"], ["dsc"], strict, tag)
    joined = df.join(lookup, (df["prop_type"] == lookup[f"{tag}_inftyp"])
                     & (df["prop_sub_type"] == lookup[f"{tag}_infsubtyp"]), "inner")
    label, n = F.col(f"{tag}_dsc"), F.col(f"{tag}_n")
    if strict:
        joined = _fail_where(joined, n > 1, "property kind has more than one label row:",
                             ["prop_type", "prop_sub_type"])
    out = [F.col(c) for c in df.columns] + [label.alias("prop_type_str")]
    if not strict:
        out.append(n.alias("n_prop_type_str"))
    return joined.select(*out)


def label_link_kinds(df: DataFrame, snapshot: Snapshot, strict: bool = True) -> DataFrame:
    """Add `link_type_str` for (link_type_lo, link_type_hi).

    The label is the kind's description, or 'xxx' when that is NULL. A kind in
    use with no lookup row or with two fails the job in strict mode; in lenient
    mode such rows keep a NULL label and `n_link_type_str` tells the count.
    """
    tag = "_kind"
    lookup = _lookup(snapshot.csv_linktype, ["acctyplo", "acctyphi"], ["staticdesc"], strict, tag)
    joined = df.join(lookup, (df["link_type_lo"] == lookup[f"{tag}_acctyplo"])
                     & (df["link_type_hi"] == lookup[f"{tag}_acctyphi"]), "left")
    found = F.coalesce(F.col(f"{tag}_n"), F.lit(0))
    label = F.when(found > 0, F.coalesce(F.col(f"{tag}_staticdesc"), F.lit(UNNAMED_LINK_KIND)))
    kind = ["link_type_lo", "link_type_hi"]
    out = [F.col(c) for c in df.columns]
    if strict:
        joined = _fail_where(joined, found == 0, "link kind has no label row:", kind)
        joined = _fail_where(joined, found > 1, "link kind has more than one label row:", kind)
        return joined.select(*out, label.alias("link_type_str"))
    return joined.select(*out, label.alias("link_type_str"), found.alias("n_link_type_str"))


def label_family(df: DataFrame, snapshot: Snapshot, family, strict: bool = True) -> DataFrame:
    """Attach every label a census family stores."""
    if family in (schemas.OBJECT, schemas.STRING_PROPERTY, schemas.NUMERIC_PROPERTY):
        out = label_types(df, snapshot, "object_type", "object_type_str", "language", strict)
        if family is not schemas.OBJECT:
            out = label_properties(out, snapshot, strict)
        return out
    out = label_types(df, snapshot, "caller_type", "caller_type_str", "language", strict)
    out = label_types(out, snapshot, "called_type", "called_type_str", None, strict)
    return label_link_kinds(out, snapshot, strict)


def used_link_kinds(wide_by_code: DataFrame, snapshot: Snapshot) -> DataFrame:
    """(link_type_lo, link_type_hi, link_type_str) for each link kind used by a
    link census group, checked strictly: a missing or doubled lookup row fails."""
    kinds = wide_by_code.select("link_type_lo", "link_type_hi").distinct()
    return label_link_kinds(kinds, snapshot, strict=True)
