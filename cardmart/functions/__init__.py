"""Column expressions: formatting, parsing and validation rules."""

from cardmart.functions.columns import *
