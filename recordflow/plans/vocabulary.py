"""Registry of the rules, functions and formats that flow metadata can reference by name."""

from __future__ import annotations

from collections.abc import Mapping

from recordflow.formats import BUILT_IN_FORMATS, FileFormat
from recordflow.functions.derived import BUILT_IN_FUNCTIONS, FieldFunction
from recordflow.functions.rules import BUILT_IN_RULES, Rule


class Vocabulary:
    """The built-in rules, functions and formats, merged with any custom ones.

    strict: reject a flow that references an unknown rule, instead of logging and skipping the rule.
    """

    def __init__(
        self,
        rules: Mapping[str, Rule] | None = None,
        functions: Mapping[str, FieldFunction] | None = None,
        formats: Mapping[str, FileFormat] | None = None,
        strict: bool = False,
    ):
        self.rules = {**BUILT_IN_RULES, **(rules or {})}
        self.functions = {**BUILT_IN_FUNCTIONS, **(functions or {})}
        self.formats = {
            **BUILT_IN_FORMATS,
            **{name.upper(): fmt for name, fmt in (formats or {}).items()},
        }
        self.strict = strict


DEFAULT_VOCABULARY = Vocabulary()
