"""Fixed schemas of the extract tables, the label tables and the stored history.

Every table is read with an explicit schema; nothing is inferred.
"""

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Snapshot extracts: both snapshots in one table, told apart by `snap`.
EXTRACTS = {
    "code_keys": _schema(("idkey", _L), ("snap", _I), ("objtyp", _I), ("keynam", _S),
                         ("extracted_at", _TS)),
    "objpro": _schema(("idobj", _L), ("idpro", _L), ("prop", _I), ("snap", _I),
                      ("extracted_at", _TS)),
    "objdsc": _schema(("idobj", _L), ("inftyp", _I), ("infsubtyp", _I), ("infval", _S),
                      ("snap", _I), ("extracted_at", _TS)),
    "objinf": _schema(("idobj", _L), ("inftyp", _I), ("infsubtyp", _I), ("infval", _L),
                      ("snap", _I), ("extracted_at", _TS)),
    "acc": _schema(("idacc", _L), ("idclr", _L), ("idcle", _L), ("acctyplo", _I),
                   ("acctyphi", _I), ("accknd", _I), ("prop", _I), ("snap", _I),
                   ("extracted_at", _TS)),
    "objects": _schema(("idkey", _L), ("objtyp", _I), ("idshortnam", _S), ("snap", _I),
                       ("extracted_at", _TS)),
    "sys_package_version": _schema(("snap", _I), ("package_name", _S), ("version", _S)),
}

# Label tables: small, the same for both snapshots.
LOOKUPS = {
    "objtypstr": _schema(("objtyp", _I), ("objtypstr", _S), ("lngstr", _S)),
    "objdscref": _schema(("inftyp", _I), ("infsubtyp", _I), ("dsc", _S)),
    "csv_linktype": _schema(("acctyplo", _I), ("acctyphi", _I), ("staticdesc", _S)),
}

INPUTS = {**EXTRACTS, **LOOKUPS}

# The names projects are registered under; only the comparison of dependencies by name reads it.
PROJECT_NAMES = {"project_names": _schema(("idpro", _L), ("snap", _I), ("pronam", _S), ("extracted_at", _TS))}
TABLES = {**INPUTS, **PROJECT_NAMES}

# The tables that each kind of work reads.
SCOPE_TABLES = ("code_keys", "objpro")
OBJECT_TABLES = (*SCOPE_TABLES, "objtypstr")
STRING_PROPERTY_TABLES = (*OBJECT_TABLES, "objdsc", "objdscref")
NUMERIC_PROPERTY_TABLES = (*OBJECT_TABLES, "objinf", "objdscref")
LINK_TABLES = (*OBJECT_TABLES, "acc", "csv_linktype")
CENSUS_TABLES = tuple(name for name in INPUTS if name != "objects")
SIGNATURE_TABLES = ("code_keys", "objects")
DEPENDENCY_SOURCES = (*SCOPE_TABLES, "objects")

# Columns that only place a row in time or in a snapshot.
BOOKKEEPING = ("snap", "extracted_at")

# Key and measure columns of each census family, as stored.
OBJECT_KEY = ("object_type",)
PROPERTY_KEY = ("object_type", "prop_type", "prop_sub_type")
LINK_KEY = ("caller_type", "link_type_lo", "link_type_hi", "called_type")
DYNAMIC_LINK_KEY = LINK_KEY + ("link_status",)


class Family:
    """One census family: its history table, compare key, measures and labels.

    `flags` are constant columns stored between key and measures.
    """

    def __init__(self, name, table, key, measures, labels, flags=()):
        self.name = name
        self.table = table
        self.key = tuple(key)
        self.measures = tuple(measures)
        self.labels = tuple(labels)
        self.flags = tuple(flags)

    @property
    def columns(self):
        """Stored columns after id and type, in order."""
        return self.key + self.flags + self.measures + self.labels

    def __repr__(self):
        return f"Family({self.name})"


OBJECT = Family("object", "delta_object", OBJECT_KEY, ("value",),
                ("object_type_str", "language"))
STRING_PROPERTY = Family("string_property", "delta_props", PROPERTY_KEY, ("value",),
                         ("object_type_str", "prop_type_str", "language"))
NUMERIC_PROPERTY = Family("numeric_property", "delta_propn", PROPERTY_KEY, ("value", "total"),
                          ("object_type_str", "prop_type_str", "language"))
LINK = Family("link", "delta_link", LINK_KEY, ("value",),
              ("caller_type_str", "link_type_str", "called_type_str", "language"))
# Groups of different raw dynamic codes can share this visible key, so it is
# not unique in a census; comparisons first sum rows of equal key.
DYNAMIC_LINK = Family("dynamic_link", "delta_dynlink", DYNAMIC_LINK_KEY, ("value",),
                      ("caller_type_str", "link_type_str", "called_type_str", "language"),
                      flags=("link_rf",))

FAMILIES = (OBJECT, STRING_PROPERTY, NUMERIC_PROPERTY, LINK, DYNAMIC_LINK)
# The tables that a labelled census of each family reads.
FAMILY_TABLES = {OBJECT: OBJECT_TABLES, STRING_PROPERTY: STRING_PROPERTY_TABLES,
                 NUMERIC_PROPERTY: NUMERIC_PROPERTY_TABLES, LINK: LINK_TABLES, DYNAMIC_LINK: LINK_TABLES}
FAMILY_BY_NAME = {f.name: f for f in FAMILIES}

_COLUMN_TYPES = {
    "id": _I, "type": _S, "census": _S,
    "object_type": _I, "prop_type": _I, "prop_sub_type": _I,
    "caller_type": _I, "link_type_lo": _I, "link_type_hi": _I, "called_type": _I,
    "link_status": _S, "link_rf": _S, "value": _L, "total": _L,
    "object_type_str": _S, "prop_type_str": _S, "caller_type_str": _S,
    "link_type_str": _S, "called_type_str": _S, "language": _S,
}


def family_schema(family, with_run=True):
    """Schema of a family's history rows (with id and type when `with_run`)."""
    names = (("id", "type") if with_run else ()) + family.columns
    return _schema(*[(n, _COLUMN_TYPES[n]) for n in names])


# Union of all census families, labels left out: one row per census row of a capture.
CAPTURE_COLUMNS = ("id", "census", "type", "object_type", "prop_type", "prop_sub_type",
                   "caller_type", "link_type_lo", "link_type_hi", "called_type",
                   "link_status", "link_rf", "value", "total")
LABEL_COLUMNS = ("object_type_str", "prop_type_str", "caller_type_str", "link_type_str",
                 "called_type_str", "language")
CAPTURE_SCHEMA = _schema(*[(n, _COLUMN_TYPES[n]) for n in CAPTURE_COLUMNS])
STAGED_SCHEMA = _schema(*[(n, _COLUMN_TYPES[n]) for n in CAPTURE_COLUMNS + LABEL_COLUMNS])

# Run ledger, whether a run keeps exact totals, and high-water marks.
RUNS_SCHEMA = _schema(("id", _I), ("tag", _S))
TOTALS_SCHEMA = _schema(("id", _I), ("exact", T.BooleanType()))
MARKS_SCHEMA = _schema(("id", _I), ("type", _S), ("name", _S), ("value", _L))

# Dependency tables, rebuilt whole on each refresh.
DEPENDENCY_TABLES = {
    "delta_java_method": _schema(("idkey", _L), ("idshortnam", _S), ("args", _S)),
    "delta_java_method_args": _schema(("idkey", _L), ("idshortnam", _S), ("arg", _S)),
    "delta_java_projects": _schema(("idpro", _L), ("pronam", _S)),
    "delta_java_dependencies": _schema(("idpro", _L), ("pronam", _S), ("idprodep", _L),
                                       ("prodepnam", _S)),
}
