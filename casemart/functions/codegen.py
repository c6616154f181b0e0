"""Keep Spark's generated methods small enough for JIT compilation."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest


def isolate_codegen(expr: Column) -> Column:
    """Force an expression into its own generated method without changing its value.

    Spark inlines a whole projection into one method, and the JVM does not JIT-compile methods over 8,000 bytes,
    a limit that cleaning a full row exceeds. Referencing the expression twice triggers subexpression elimination,
    which evaluates it once in a separate method.
    """
    return greatest(expr, expr)
