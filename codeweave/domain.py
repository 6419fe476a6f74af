"""The code domain: which codes are valid and which root codes exist."""

from __future__ import annotations

# Root diagnosis codes of the substance-use chapter: F10 (alcohol) to F19 (several substances).
ROOT_CODES = ("F10", "F11", "F12", "F13", "F14", "F15", "F16", "F17", "F18", "F19")

# A valid code is a root code, optionally followed by a dot and a subtype.
CODE_PATTERN = r"^F1[0-9](\..+)?$"

HIERARCHY_RELATION = "is_a/subtype_of"
UNSPECIFIED_RELATION = "UNSPECIFIED"

DEATHS = "defunciones"
VISITS = "urgencias"
