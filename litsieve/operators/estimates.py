"""Parse numeric estimates from full-text tables and pool them.

A table of estimates has the columns variable, estimate and n, in any order and case, with lines
separated by line feeds and cells by '|'.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.functions.text import ascii_lower
from litsieve.operators.corpus import lookup_ids
from litsieve.operators.sections import extract_tables

COLUMNS = ("variable", "estimate", "n")

_ESTIMATE_PATTERN = r"\A[+-]?[0-9]{1,9}([.][0-9]+)?\z"
_COUNT_PATTERN = r"\A[0-9]{1,9}\z"


def read_estimates(blocks: DataFrame, papers: DataFrame) -> DataFrame:
    """Parse a corpus's full-text tables into (uuid, pos, line, variable, estimate, n, problem).

    Each line after the header yields either its three values or a `problem`. A table with an
    invalid header yields a single error row, for line 0.
    """
    lines = F.split(ascii_lower("text"), "\n")
    header, cells = F.col("header"), F.col("cells")
    matched_cols = F.array_sort(F.filter(header, lambda name: name.isin(*COLUMNS)))
    table_rows = (
        lookup_ids(extract_tables(blocks), papers)
        .withColumn(
            "header", _split_cells(ascii_lower(F.substring_index("text", "\n", 1)))
        )
        .withColumn("is_sound", matched_cols == F.lit(sorted(COLUMNS)))
        .select(
            "uuid",
            "pos",
            "header",
            "is_sound",
            F.posexplode(lines).alias("line", "cells"),
        )
        .filter(F.col("is_sound") == (F.col("line") > 0))
        .withColumn("cells", _split_cells(cells))
    )
    variable, estimate, n = (
        F.get(cells, (F.array_position(header, name) - 1).cast("int"))
        for name in COLUMNS
    )
    parse_error = (
        F.when(~F.col("is_sound"), "not a table of variable, estimate and n")
        .when(F.size(cells) != F.size(header), "wrong number of cells")
        .when(variable == "", "no variable")
        .when(~estimate.rlike(_ESTIMATE_PATTERN), "estimate is not a plain number")
        .when(
            ~n.rlike(_COUNT_PATTERN) | (n.try_cast("long") == 0),
            "n is not a positive count",
        )
    )
    values = zip(COLUMNS, (variable, estimate.try_cast("double"), n.try_cast("long")))
    value_cols = [
        F.when(F.isnull("problem"), value).alias(name) for name, value in values
    ]
    return table_rows.withColumn("problem", parse_error).select(
        "uuid", "pos", "line", *value_cols, "problem"
    )


def pool_estimates(estimates: DataFrame) -> DataFrame:
    """Compute each variable's n-weighted mean estimate, estimate range and paper counts by sign."""
    per_paper = estimates.groupBy("variable", "uuid").agg(
        F.count("*").alias("lines"),
        F.sum("n").alias("n"),
        F.sum(F.col("estimate") * F.col("n")).alias("weighted"),
        F.min("estimate").alias("lowest"),
        F.max("estimate").alias("highest"),
    )
    return per_paper.groupBy("variable").agg(
        F.sum("lines").alias("n_estimates"),
        F.count("*").alias("n_papers"),
        F.count_if(F.col("lowest") > 0).alias("n_positive"),
        F.count_if(F.col("highest") < 0).alias("n_negative"),
        F.sum("n").alias("total_n"),
        (F.sum("weighted") / F.sum("n")).alias("pooled"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def _split_cells(line: Column) -> Column:
    return F.transform(F.split(line, r"\|"), lambda cell: F.btrim(cell, F.lit(" \t\r")))
