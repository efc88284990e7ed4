"""Fixed codes and word lists the censuses and the dependency inference rely on.

These values define the results: changing one changes which rows are counted.
"""

# Object type codes with a fixed meaning.
JAVA_CLASS_TYPE = 100
JAVA_METHOD_TYPE = 102
PROJECT_TYPE = 900

# Numeric property kinds (inftyp, infsubtyp) that the numeric census never measures.
EXCLUDED_NUMERIC_KINDS = ((3, 0), (4, 0))

# Bounds of a 32-bit signed integer: a numeric group whose sum leaves this range is
# stored with total 0 unless exact totals are requested. Both bounds are kept.
INT32_MIN = -2147483648
INT32_MAX = 2147483647

# Argument tokens that are never a project class: primitive and array type names,
# matched exactly and case-sensitively ("String" and "long[]" are not in the list).
PRIMITIVE_ARGUMENTS = (
    "boolean", "int", "int[]", "long", "float", "string",
    "byte", "byte[]", "short", "double", "char", "char[]",
)

# A signature whose argument part contains this text literally is not split.
UNRESOLVED_SIGNATURE_MARKER = "99?"

# Package row that carries the installed base version.
BASE_PACKAGE = "BASE_LOCAL"

# Run tags read "Upgrade to <version> at <time>".
RUN_TAG_PREFIX = "Upgrade to "
RUN_TAG_TIME_SEPARATOR = " at "
# Time in whole seconds followed by the UTC offset, e.g. 2026-03-02 10:15:30+00.
RUN_TAG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssx"

# Link label used when a link kind's lookup row has no description.
UNNAMED_LINK_KIND = "xxx"

# Dynamic link status: 'I' when the dynamic code is 1, otherwise 'E'; the
# resolution flag is always 'Y'.
DYNAMIC_STATUS_IMPLICIT = "I"
DYNAMIC_STATUS_EXPLICIT = "E"
DYNAMIC_LINK_RF = "Y"

# Census type codes (case-sensitive).
BEFORE = "B"          # census of the earlier state
AFTER = "A"           # census of the later state
RETAINED = "M"        # later state, limited to ids up to the before mark
CHANGED = "X"         # key in A and B, a measure differs: A - B
CHANGED_BY_NEW = "x"  # key in A and M, a measure differs: A - M
NEW = "N"             # key in A, not in B
NEW_ON_OLD = "n"      # key in M, not in B
REMOVED = "D"         # key in B, not in A: -B
DIFFERENCE_CODES = (CHANGED, CHANGED_BY_NEW, NEW, NEW_ON_OLD, REMOVED)
