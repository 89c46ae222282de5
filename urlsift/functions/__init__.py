"""Column expressions: all JVM-side, usable in any select or filter."""

from urlsift.functions.keyed import keyed_uniform
from urlsift.functions.ratios import f1_from_pr, safe_ratio
from urlsift.functions.text import WORD, tokenize, with_token_runs

__all__ = ["keyed_uniform", "safe_ratio", "f1_from_pr", "tokenize", "with_token_runs", "WORD"]
