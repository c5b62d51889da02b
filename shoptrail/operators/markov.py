"""Hitting probabilities between the states of a Markov chain.

Expected visit counts are I + P + P**2 + ... for the transition matrix P. Each iteration doubles the
number of terms, so even walks of a billion steps take thirty iterations. Matrices are block-sparse:
only non-empty square tiles are stored, and multiplication is a join on the tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    posexplode,
)

from shoptrail.operators.joins import look_up
from shoptrail.operators.numbering import with_row_index
from shoptrail.workspace import IterationState, materialize, measure

TILE_SIZE = 128

_PROBABILITY_TOLERANCE = 1e-17
_MAX_ITERATIONS = 64
_TILE_KEY = ["is_power", "row", "column"]
_TILE_SCHEMA = "is_power boolean, row long, column long, cells array<double>"


def compute_hitting_probabilities(
    transitions: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Compute the probability (``chance``) of ever reaching ``target`` from ``source``.

    ``transitions`` has the same three columns for a single step. Every walk must eventually end,
    which happens at states whose outgoing probabilities sum to less than 1. A state reaches itself
    with probability 1, and unreachable pairs are omitted.
    """
    transitions = materialize(transitions)
    state_names = transitions.select(
        explode(array("source", "target")).alias("state")
    ).distinct()
    states = with_row_index(state_names, ["state"], "number")

    checkpoints = IterationState(transitions.sparkSession)
    tiles = checkpoints.store(
        _to_tiles(_build_initial_entries(transitions, states), tile_size)
    )
    for _ in range(_MAX_ITERATIONS):
        if not measure(tiles, powers=count_if("is_power")).powers:
            return _to_hitting_probabilities(tiles, states, tile_size)
        tiles = checkpoints.store(_double_power_series(tiles, tile_size))
    raise ValueError("some walks of the chain never end")


def _build_initial_entries(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Build the entries of P and I. Self-loops reach no new state, so P is renormalized without them."""
    is_self_loop = col("source") == col("target")
    self_loops = transitions.filter(is_self_loop).select(
        "source", col("chance").alias("stay")
    )
    outgoing = look_up(
        transitions.filter(~is_self_loop), self_loops, ["source"], "left"
    )
    outgoing = look_up(outgoing, states.toDF("source", "i"), ["source"])
    outgoing = look_up(outgoing, states.toDF("target", "j"), ["target"])
    probability = col("chance") / (1 - coalesce("stay", lit(0.0)))
    power = outgoing.select(
        lit(True).alias("is_power"), "i", "j", probability.alias("value")
    )
    return power.union(states.select(lit(False), "number", "number", lit(1.0)))


def _to_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    def build_tile(group: pa.Table) -> pa.Table:
        cells = np.zeros(tile_size * tile_size)
        cells[group["place"].to_numpy()] = group["value"].to_numpy()
        return (
            group.select(_TILE_KEY)
            .slice(0, 1)
            .append_column("cells", pa.array([cells]))
        )

    i, j = col("i"), col("j")
    coordinates = {
        "row": floor(i / tile_size),
        "column": floor(j / tile_size),
        "place": i % tile_size * tile_size + j % tile_size,
    }
    return (
        entries.withColumns(coordinates)
        .groupBy(_TILE_KEY)
        .applyInArrow(build_tile, _TILE_SCHEMA)
    )


def _double_power_series(tiles: DataFrame, tile_size: int) -> DataFrame:
    """Given the current power Q and partial sum S, compute Q @ Q and S + Q @ S."""

    def sum_tile_products(group: pa.Table) -> pa.Table:
        total = np.zeros((tile_size, tile_size))
        for factor, cells in zip(group["factor"], group["cells"]):
            tile = cells.values.to_numpy().reshape(tile_size, tile_size)
            if factor.is_valid:
                tile = factor.values.to_numpy().reshape(tile_size, tile_size) @ tile
            total += tile
        return (
            group.select(_TILE_KEY)
            .slice(0, 1)
            .append_column("cells", pa.array([total.ravel()]))
        )

    factors = (
        tiles.filter("is_power")
        .select("row", "column", "cells")
        .toDF("row", "via", "factor")
    )
    products = look_up(factors, tiles.withColumnRenamed("row", "via"), ["via"]).drop(
        "via"
    )
    return (
        products.unionByName(tiles.filter("NOT is_power"), allowMissingColumns=True)
        .groupBy(_TILE_KEY)
        .applyInArrow(sum_tile_products, _TILE_SCHEMA)
        .filter(array_max("cells") > _PROBABILITY_TOLERANCE)
    )


def _to_hitting_probabilities(
    tiles: DataFrame, states: DataFrame, tile_size: int
) -> DataFrame:
    """Convert expected visits N to N[i, j] / N[j, j]: a walk reaching j averages N[j, j] visits."""
    offset = col("place")
    visits = (
        tiles.select("row", "column", posexplode("cells").alias("place", "visits"))
        .filter(col("visits") > 0)
        .select(
            (col("row") * tile_size + floor(offset / tile_size)).alias("i"),
            (col("column") * tile_size + offset % tile_size).alias("j"),
            "visits",
        )
    )
    diagonal = visits.filter(col("i") == col("j")).select(
        "j", col("visits").alias("returns")
    )
    targets = look_up(diagonal, states.toDF("target", "j"), ["j"])
    joined = look_up(look_up(visits, states.toDF("source", "i"), ["i"]), targets, ["j"])
    return joined.select(
        "source", "target", (col("visits") / col("returns")).alias("chance")
    )
