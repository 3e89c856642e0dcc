"""JVM opcode categories that drive the solver's cost number.

Allocation: new (187), newarray (188), anewarray (189), multianewarray (197).
Load/store: the local-variable and array loads and stores, 21..86 (iload ..
sastore), plus getfield (180) and putfield (181); static field access is "other".
Conditional branch: ifeq .. if_acmpne (153..166), ifnull (198), ifnonnull (199).

A request's cost is 1000 * allocations + 5 * loads/stores + 4 * branches + 3 * other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOCATION = (187, 188, 189, 197)
LOAD_STORE_RANGE = (21, 86)
LOAD_STORE_EXTRA = (180, 181)
BRANCH_RANGE = (153, 166)
BRANCH_EXTRA = (198, 199)

WEIGHT_ALLOC = 1000
WEIGHT_LOAD_STORE = 5
WEIGHT_BRANCH = 4
WEIGHT_OTHER = 3


def is_allocation(op: Column) -> Column:
    return op.isin(*ALLOCATION)


def is_load_store(op: Column) -> Column:
    return op.between(*LOAD_STORE_RANGE) | op.isin(*LOAD_STORE_EXTRA)


def is_branch(op: Column) -> Column:
    return op.between(*BRANCH_RANGE) | op.isin(*BRANCH_EXTRA)


def weighted(alloc: Column, load_store: Column, branch: Column, other: Column) -> Column:
    return (
        F.lit(WEIGHT_ALLOC) * alloc + F.lit(WEIGHT_LOAD_STORE) * load_store
        + F.lit(WEIGHT_BRANCH) * branch + F.lit(WEIGHT_OTHER) * other
    ).cast("bigint")
