"""Column expressions used across the jobs; all run JVM-side inside whole-stage codegen."""

from reelrank.functions.expressions import (
    abs_error,
    cap,
    dot,
    error_outcome,
    round9,
    safe_ratio,
)

__all__ = ["abs_error", "cap", "dot", "error_outcome", "round9", "safe_ratio"]
