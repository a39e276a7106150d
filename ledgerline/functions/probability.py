"""Tail probabilities of Student's t and chi-square as Spark columns.

Spark ships Apache Commons Math, whose regularized beta and gamma functions
are reachable through ``reflect``; the result comes back as text and is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom: I_{df/(df+t^2)}(df/2, 1/2)."""
    x = df / (df + t * t)
    p = F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x.cast("double"),
                  (df / 2.0).cast("double"), F.lit(0.5)).cast("double")
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def chi_square_upper_p(stat: Column, dof: Column) -> Column:
    """P(X >= stat) for chi-square with ``dof`` degrees of freedom: Q(dof/2, stat/2)."""
    q = F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), (dof / 2.0).cast("double"),
                  (stat / 2.0).cast("double")).cast("double")
    return F.when(stat.isNotNull() & (dof > 0), F.least(F.greatest(q, F.lit(0.0)), F.lit(1.0)))
