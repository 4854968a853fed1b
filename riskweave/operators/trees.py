"""A boosted tree ensemble stored as a node table, applied to DataFrames.

The node table has one row per (tree, node): an inner node sends a row to
``left_child`` when its feature value is <= ``threshold`` and to
``right_child`` otherwise (also when the value is missing or NaN); a leaf adds
``leaf_value`` to the row's margin (log-odds). ``cover`` is the training weight
reaching the node.

The model is small and of bounded size (trees x 2^(depth+1) nodes), so it is
read once on the driver, size-checked, and turned into

* tables of leaf values for scoring: a part of a tree that few nodes decide
  needs one lookup by the pattern of their outcomes, over a whole Arrow batch
  with NumPy. Trees with longer paths advance one level at a time instead;
* lookup tables for exact path-dependent TreeSHAP, evaluated the same way.

Both travel to executors once, as broadcast variables. (A CASE expression
per tree would keep scoring in the JVM, but 300 of them exceed the 64 KB
method limit of generated code and Spark falls back to interpreting them,
which is several times slower; ``margin_expression`` still offers it for
small ensembles.)
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.operators.kernels import ship_by_value
from riskweave.schema import MODEL_FEATURES

ship_by_value(__name__)

# Refuse node tables beyond this many rows: the model is held on the driver.
MAX_NODES = 2_000_000

TABULATED_FEATURES = 6  # a leaf's table has 2^features rows
CELLS_AT_ONCE = 4_000_000
PATTERN_NODES = 8  # a part of a tree is tabulated for all outcomes of at most so many nodes
ROWS_AT_ONCE = 2_048


@dataclass
class Node:
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    value: float | None
    cover: float


@dataclass
class TreeEnsemble:
    """A fitted ensemble: trees of nodes, in tree order, and its feature order."""

    trees: list[dict[int, Node]]
    features: tuple[str, ...] = MODEL_FEATURES
    _shap_tables: dict | None = field(default=None, repr=False)

    @classmethod
    def from_node_table(cls, nodes: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> "TreeEnsemble":
        """Read a node table (tree, node, feature, threshold, left_child, right_child, leaf_value, cover).

        The table is read structurally: a node with a child link is an inner
        node. An inner node without a feature treats the row's value as
        missing (the row goes right); a missing, dangling or repeated child
        link becomes a leaf worth 0; a leaf without a value is worth 0.
        """
        n = nodes.count()
        if n > MAX_NODES:
            raise ValueError(f"node table has {n} rows; at most {MAX_NODES} are supported")
        rows = nodes.select(
            "tree", "node", "feature", "threshold", "left_child", "right_child", "leaf_value", "cover"
        ).collect()
        by_tree: dict[int, dict[int, Node]] = {}
        for r in rows:
            by_tree.setdefault(r["tree"], {})[r["node"]] = Node(
                r["feature"], r["threshold"], r["left_child"], r["right_child"], r["leaf_value"],
                float(r["cover"]),
            )
        unknown = {
            nd.feature for t in by_tree.values() for nd in t.values()
            if nd.feature is not None and (nd.left is not None or nd.right is not None)
        } - set(features)
        if unknown:
            raise ValueError(f"trees split on unknown features: {sorted(unknown)}")
        return cls([_clean_tree(by_tree[t]) for t in sorted(by_tree)], tuple(features))

    # ---- margin as a Spark expression ------------------------------------------------

    def _tree_expr(self, tree: dict[int, Node], node_id: int, cols: dict[str, Column], depth=0) -> Column:
        nd = tree[node_id]
        if _is_leaf(nd):
            return F.lit(float(nd.value))
        left = self._tree_expr(tree, nd.left, cols, depth + 1)
        right = self._tree_expr(tree, nd.right, cols, depth + 1)
        if nd.feature is None or nd.threshold is None:
            return right
        # A null comparison (missing value) is not true, so it takes the right branch,
        # and NaN compares greater than every number in Spark, so it does too.
        return F.when(cols[nd.feature] <= F.lit(float(nd.threshold)), left).otherwise(right)

    def margin_expression(self, cols: dict[str, Column] | None = None) -> Column:
        """Sum of the leaf values a row reaches, as one CASE expression per tree (JVM only)."""
        cols = cols or {f: F.col(f) for f in self.features}
        terms = [self._tree_expr(t, 0, cols) for t in self.trees]
        while len(terms) > 1:  # balanced sum keeps the expression shallow
            terms = [a + b if b is not None else a for a, b in zip(terms[::2], terms[1::2] + [None])]
        return terms[0] if terms else F.lit(0.0)

    def node_arrays(self) -> dict:
        """Dense (trees x max nodes) arrays of split feature, threshold, children and leaf value."""
        width = max(max(t) for t in self.trees) + 1 if self.trees else 1
        n = len(self.trees)
        feat_index = {f: i for i, f in enumerate(self.features)}
        feat = np.zeros((n, width), dtype=np.int64)
        thr = np.zeros((n, width))
        left = np.zeros((n, width), dtype=np.int64)
        right = np.zeros((n, width), dtype=np.int64)
        value = np.zeros((n, width))
        leaf = np.ones((n, width), dtype=bool)
        depth = 0
        for t, tree in enumerate(self.trees):
            for nid, nd in tree.items():
                if _is_leaf(nd):
                    value[t, nid] = nd.value
                    left[t, nid] = right[t, nid] = nid
                else:
                    leaf[t, nid] = False
                    if nd.feature is None or nd.threshold is None:
                        thr[t, nid] = np.nan  # no usable split: every row goes right
                    else:
                        feat[t, nid], thr[t, nid] = feat_index[nd.feature], nd.threshold
                    left[t, nid], right[t, nid] = nd.left, nd.right
            depth = max(depth, _depth(tree, 0))
        leaves, parts = self._leaf_paths()
        tables = {} if leaves else {  # long paths are walked node by node
            **self._outcome_tables(parts), "part_tree": [t for t, _, _ in parts],
            "part_values": [_part_values(own, part) for _, own, part in parts],
        }
        return {"feat": feat, "thr": thr, "left": left, "right": right, "value": value,
                "leaf": leaf, "depth": depth, **tables}

    def margin(self, cols: dict[str, Column] | None = None) -> Column:
        """Sum of the leaf values each row reaches (missing values go right)."""
        cols = cols or {f: F.col(f) for f in self.features}
        spark = SparkSession.getActiveSession()
        shared = spark.sparkContext.broadcast(self.node_arrays())

        @F.pandas_udf(T.DoubleType())
        def _margin(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            arrays = shared.value
            for series in batches:
                x = np.column_stack([s.to_numpy(dtype=np.float64, na_value=np.nan) for s in series])
                yield pd.Series(ensemble_margin(arrays, x))

        return _margin(*[cols[f].cast("double") for f in self.features])

    def expected_value(self) -> float:
        """The margin's expectation under the trees' cover weights (the Shapley base value)."""

        def expect(tree, nid):
            nd = tree[nid]
            if _is_leaf(nd):
                return nd.value
            if nd.feature is None or nd.threshold is None:
                return expect(tree, nd.right)
            lc, rc = tree[nd.left].cover, tree[nd.right].cover
            if lc + rc == 0:
                return 0.5 * (expect(tree, nd.left) + expect(tree, nd.right))
            return (lc * expect(tree, nd.left) + rc * expect(tree, nd.right)) / (lc + rc)

        return float(sum(expect(t, 0) for t in self.trees))

    def _splitting_nodes(self) -> list[tuple[int, int, int]]:
        """(feature, tree, node) of all nodes that split, those of one feature side by side."""
        feat_index = {f: i for i, f in enumerate(self.features)}
        return sorted(
            (feat_index[nd.feature], t, nid) for t, tree in enumerate(self.trees) for nid, nd in tree.items() if _splits(nd)
        )

    def _leaf_paths(self) -> tuple[list, list]:
        """The leaves with their paths: those of parts that few nodes decide by part, and the others."""
        feat_index = {f: i for i, f in enumerate(self.features)}
        inner_id = {(t, nid): i for i, (_, t, nid) in enumerate(self._splitting_nodes())}
        leaves = []  # (value, [(inner global idx, goes_left, slot)], slot features, z)
        parts = []  # (tree, inner global idxs, their leaves)
        for t, tree in enumerate(self.trees):
            below = _nodes_below(tree)
            stack = [(0, [], None)]
            while stack:
                nid, path, part = stack.pop()
                nd = tree[nid]
                if part is None and len(path) + len(below[nid]) <= PATTERN_NODES:
                    part = []
                    parts.append((t, [inner_id[t, n] for n in [*(parent for parent, _, _ in path), *below[nid]]], part))
                if not _is_leaf(nd) and not _splits(nd):
                    # No usable split: every row goes right whatever the coalition,
                    # so the left subtree never counts and the node adds no step.
                    stack.append((nd.right, path, part))
                    continue
                if _is_leaf(nd):
                    slots: dict[int, int] = {}
                    z: list[float] = []
                    steps = []
                    for parent, goes_left, frac in path:
                        f = feat_index[tree[parent].feature]
                        if f not in slots:
                            slots[f] = len(z)
                            z.append(1.0)
                        z[slots[f]] *= frac
                        steps.append((inner_id[t, parent], goes_left, slots[f]))
                    (leaves if part is None else part).append((float(nd.value), steps, list(slots), z))
                    continue
                lc, rc = tree[nd.left].cover, tree[nd.right].cover
                total = lc + rc
                stack.append((nd.left, path + [(nid, True, lc / total if total else 0.5)], part))
                stack.append((nd.right, path + [(nid, False, rc / total if total else 0.5)], part))
        return leaves, parts

    def _outcome_tables(self, parts: list) -> dict:
        """What ``part_patterns`` needs to find the outcomes of each part's nodes."""
        inner = self._splitting_nodes()
        return {
            "inner_ends": np.searchsorted([f for f, _, _ in inner], np.arange(len(self.features) + 1)),
            "inner_thr": np.array([self.trees[t][nid].threshold for _, t, nid in inner], np.float64),
            # Unused places name one more node, which no row leaves to the left.
            "part_nodes": np.array(
                [own + [len(inner)] * (PATTERN_NODES - len(own)) for _, own, _ in parts], np.int64
            ).reshape(-1, PATTERN_NODES),
        }

    # ---- tables for TreeSHAP ---------------------------------------------------------

    def shap_tables(self) -> dict:
        """Per-leaf path tables for exact path-dependent TreeSHAP.

        For a leaf with value v whose path tests the distinct features
        u_1..u_d, let z_j be the product of the cover fractions of the path's
        edges at nodes testing u_j, and o_j(x) = 1 when x follows every such
        edge. The leaf adds v * prod_{j in S} o_j * prod_{j not in S} z_j to
        v(S), so its Shapley value for u_i is
            v * sum_{S subset of others} |S|!(d-|S|-1)!/d! * prod_S o_j * prod_rest z_j * (o_i - z_i).
        That depends on x only through the o_j. For a path of few features it is
        tabulated for all patterns of the o_j. For a longer one it is computed
        for each row: the weights are integrals of y^|S| (1-y)^(d-|S|-1), which turns
        the sum into
            v * (o_i - z_i) * integral over y from 0 to 1 of prod_{j != i} (y o_j + (1-y) z_j),
        and Gauss-Legendre points give the integral of such a polynomial exactly.
        So the work grows with the square of the path's features, not with 2^d.

        Leaves that lie close together depend on the outcomes of a few nodes.
        Their contributions are added up for every pattern of these outcomes,
        so a row takes one lookup for all of them.
        """
        if self._shap_tables is not None:
            return self._shap_tables
        leaves, parts = self._leaf_paths()
        short = [leaf for leaf in leaves if len(leaf[3]) <= TABULATED_FEATURES]
        long = [leaf for leaf in leaves if len(leaf[3]) > TABULATED_FEATURES]
        tabulated = _path_arrays(short, len(self.features))
        tabulated["table"] = np.array([_leaf_table(v, np.array(z), tabulated["width"]) for v, _, _, z in short])
        integrated = _path_arrays(long, len(self.features))
        width = integrated["width"]
        integrated["value"] = np.array([v for v, *_ in long])
        integrated["z"] = np.array([z + [1.0] * (width - len(z)) for *_, z in long]).reshape(-1, width)
        points, weights = np.polynomial.legendre.leggauss(-(-width // 2))
        integrated["points"], integrated["weights"] = (points + 1) / 2, weights / 2
        self._shap_tables = {
            **self._outcome_tables(parts),
            "part_tables": [_part_table(own, part, len(self.features)) for _, own, part in parts],
            "tabulated": tabulated,
            "integrated": integrated,
        }
        return self._shap_tables


def _path_arrays(leaves: list[tuple], n_features: int) -> dict:
    """The path steps (node, side, feature slot) of leaves (value, steps, features, z) as padded arrays."""
    shape = len(leaves), max((len(steps) for _, steps, _, _ in leaves), default=0)
    width = max((len(own) for _, _, own, _ in leaves), default=1) or 1
    node, slot = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    left, valid = np.zeros(shape, bool), np.zeros(shape, bool)
    slot_feature = np.zeros((len(leaves), width, n_features))
    for leaf, (_, steps, own, _) in enumerate(leaves):
        for p, step in enumerate(steps):
            node[leaf, p], left[leaf, p], slot[leaf, p] = step
            valid[leaf, p] = True
        slot_feature[leaf, range(len(own)), own] = 1.0
    return {
        "node": node, "left": left, "slot": slot, "valid": valid, "width": width,
        "slot_feature": slot_feature.reshape(-1, n_features),
    }


def _clean_tree(raw: dict[int, Node]) -> dict[int, Node]:
    """The part of a tree reachable from node 0, with every inner node having two children."""
    if 0 not in raw:
        return {0: Node(None, None, None, None, 0.0, 1.0)}
    out: dict[int, Node] = {}
    next_id = max(raw) + 1
    stack, queued = [0], {0}
    while stack:
        nid = stack.pop()
        nd = raw[nid]
        if nd.left is None and nd.right is None:
            value = nd.value if nd.value is not None and not math.isnan(nd.value) else 0.0
            out[nid] = Node(None, None, None, None, float(value), nd.cover)
            continue
        kids = []
        for child, sibling in ((nd.left, nd.right), (nd.right, nd.left)):
            if child is None or child not in raw or child in queued:
                sib_cover = raw[sibling].cover if sibling in raw else 0.0
                out[next_id] = Node(None, None, None, None, 0.0, max(nd.cover - sib_cover, 0.0))
                kids.append(next_id)
                next_id += 1
            else:
                kids.append(child)
                stack.append(child)
                queued.add(child)
        threshold = nd.threshold if nd.feature is not None else None
        out[nid] = Node(nd.feature, threshold, kids[0], kids[1], None, nd.cover)
    return out


def _is_leaf(nd: Node) -> bool:
    return nd.left is None


def _splits(nd: Node) -> bool:
    """True for an inner node whose rows may go either way."""
    return not _is_leaf(nd) and nd.feature is not None and nd.threshold is not None


def _nodes_below(tree: dict[int, Node]) -> dict[int, list[int]]:
    """The splitting nodes of each node's subtree, itself included; only the first few of more than PATTERN_NODES."""
    below: dict[int, list[int]] = {}
    stack = [(0, False)]
    while stack:
        nid, ready = stack.pop()
        nd = tree[nid]
        children = [] if _is_leaf(nd) else [nd.left, nd.right] if _splits(nd) else [nd.right]
        if ready:
            found = [n for child in children for n in below[child]] + [nid] * _splits(nd)
            below[nid] = found[: PATTERN_NODES + 1]
        else:
            stack += [(nid, True), *((child, False) for child in children)]
    return below


def _depth(tree: dict[int, Node], nid: int) -> int:
    nd = tree[nid]
    if _is_leaf(nd):
        return 0
    return 1 + max(_depth(tree, nd.left), _depth(tree, nd.right))


def ensemble_margin(arrays: dict, x: np.ndarray, chunk: int = 4096) -> np.ndarray:
    """Margins of a NumPy feature matrix; NaN (missing) goes right."""
    n_trees = arrays["feat"].shape[0]
    out = np.empty(x.shape[0])
    if "part_values" in arrays:
        for start in range(0, len(x), ROWS_AT_ONCE):
            _, pattern = part_patterns(arrays, x[start : start + ROWS_AT_ONCE])
            reached = np.zeros((n_trees, pattern.shape[1]))
            for tree, values, own in zip(arrays["part_tree"], arrays["part_values"], pattern):
                reached[tree] += values.take(own)  # 0 in all parts of a tree but one
            out[start : start + ROWS_AT_ONCE] = np.ascontiguousarray(reached.T).sum(axis=1)
        return out
    tree_idx = np.arange(n_trees)[None, :]
    for start in range(0, x.shape[0], chunk):
        xs = x[start : start + chunk]
        rows = np.arange(xs.shape[0])[:, None]
        node = np.zeros((xs.shape[0], n_trees), dtype=np.int64)
        for _ in range(arrays["depth"]):
            f = arrays["feat"][tree_idx, node]
            with np.errstate(invalid="ignore"):
                go_left = xs[rows, f] <= arrays["thr"][tree_idx, node]
            node = np.where(go_left, arrays["left"][tree_idx, node], arrays["right"][tree_idx, node])
        out[start : start + chunk] = arrays["value"][tree_idx, node].sum(axis=1)
    return out


def _leaf_table(value: float, z: np.ndarray, width: int) -> np.ndarray:
    """Shapley contributions of one leaf's path features for every o-pattern."""
    d = len(z)
    out = np.zeros((2**width, width))
    if d == 0:
        return out
    weights = [math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)]
    patterns = np.arange(2**width)
    o = ((patterns[:, None] >> np.arange(d)[None, :]) & 1).astype(float)  # (P, d)
    for i in range(d):
        others = [j for j in range(d) if j != i]
        acc = np.zeros(len(patterns))
        for size in range(len(others) + 1):
            for subset in combinations(others, size):
                term = np.full(len(patterns), weights[size])
                for j in others:
                    term = term * (o[:, j] if j in subset else z[j])
                acc += term
        out[:, i] = value * acc * (o[:, i] - z[i])
    return out


def part_patterns(tables: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which nodes send each row left (nodes x rows), and the outcomes of each part's nodes as bits (parts x rows)."""
    threshold, ends, nodes = tables["inner_thr"][:, None], tables["inner_ends"], tables["part_nodes"]
    goes_left = np.zeros((len(threshold) + 1, len(x)), bool)
    with np.errstate(invalid="ignore"):
        for values, start, end in zip(np.ascontiguousarray(x.T), ends, ends[1:]):
            np.less_equal(values, threshold[start:end], out=goes_left[start:end])
    pattern = np.zeros((len(nodes), len(x)), np.uint8)
    for place in range(PATTERN_NODES):
        pattern |= goes_left[nodes[:, place]].view(np.uint8) << np.uint8(place)
    return goes_left, pattern


def _follows(nodes: list[int], steps: list[tuple], features: int) -> np.ndarray:
    """For every pattern of the nodes' outcomes, the path features whose steps it all takes, as bits."""
    patterns = np.arange(2 ** len(nodes))
    follows = np.full(len(patterns), 2**features - 1)
    for node, left, slot in steps:
        follows &= ~(((patterns >> nodes.index(node) & 1) != left) << slot)
    return follows


def _part_values(nodes: list[int], leaves: list[tuple]) -> np.ndarray:
    """The value of the leaf that each pattern of the nodes' outcomes reaches; 0 if it is none of ``leaves``."""
    out = np.zeros(2 ** len(nodes))
    for value, steps, _, z in leaves:
        out[_follows(nodes, steps, len(z)) == 2 ** len(z) - 1] = value
    return out


def _part_table(nodes: list[int], leaves: list[tuple], n_features: int) -> np.ndarray:
    """Summed contributions (patterns x features) of some leaves for every pattern of the nodes' outcomes."""
    out = np.zeros((2 ** len(nodes), n_features))
    for value, steps, own, z in leaves:
        out[:, own] += _leaf_table(value, np.array(z), len(z))[_follows(nodes, steps, len(z))]
    return out


def _tabulated_shap(part: dict, goes_left: np.ndarray) -> np.ndarray:
    """Contributions (rows, leaves x slots), looked up by the pattern of features a row follows."""
    n_leaves, patterns, width = part["table"].shape
    bit = (1 << part["slot"]) * part["valid"]
    # A path feature's bit is cleared when the row leaves the path at any of its nodes.
    failed = np.zeros((len(goes_left), n_leaves), dtype=np.int64)
    for p in range(bit.shape[1]):
        failed |= (goes_left[:, part["node"][:, p]] != part["left"][:, p]) * bit[:, p]
    start = np.arange(n_leaves) * patterns
    return part["table"].reshape(-1, width)[start + (patterns - 1 & ~failed)].reshape(len(goes_left), -1)


def _integrated_shap(part: dict, goes_left: np.ndarray) -> np.ndarray:
    """The same for paths of many features, by integrating products over the other features."""
    z = part["z"]
    follows = np.ones((len(goes_left), *z.shape), bool)
    leaf = np.arange(len(z))
    for p in range(part["node"].shape[1]):
        off = (goes_left[:, part["node"][:, p]] != part["left"][:, p]) & part["valid"][:, p]
        follows[:, leaf, part["slot"][:, p]] &= ~off
    total = np.zeros(follows.shape)
    for y, weight in zip(part["points"], part["weights"]):
        factor = y * follows + (1 - y) * z
        others = np.ones_like(factor)
        others[..., 1:] = np.cumprod(factor[..., :-1], axis=-1)
        others[..., :-1] *= np.cumprod(factor[..., :0:-1], axis=-1)[..., ::-1]
        total += weight * others
    return (part["value"][:, None] * (follows - z) * total).reshape(len(goes_left), -1)


def tree_shap(tables: dict, x: np.ndarray, chunk: int = 64) -> np.ndarray:
    """Shapley values (rows x features) of a NumPy feature matrix; NaN means missing."""
    out = np.zeros((len(x), len(tables["inner_ends"]) - 1))
    cells = len(tables["integrated"]["slot_feature"])
    chunk = max(1, min(chunk, CELLS_AT_ONCE // max(1, cells)))
    for first in range(0, len(x), ROWS_AT_ONCE):
        xs, total = x[first : first + ROWS_AT_ONCE], out[first : first + ROWS_AT_ONCE]
        goes_left, pattern = part_patterns(tables, xs)
        for own, table in zip(pattern, tables["part_tables"]):
            total += table.take(own, axis=0)
        for name, contributions in (("tabulated", _tabulated_shap), ("integrated", _integrated_shap)):
            for start in range(0, len(xs), chunk) if len(tables[name]["node"]) else ():
                some = goes_left[:, start : start + chunk].T
                total[start : start + chunk] += contributions(tables[name], some) @ tables[name]["slot_feature"]
    return out


def shap_column(spark, ensemble: TreeEnsemble, cols: dict[str, Column] | None = None) -> Column:
    """array<double> of the 14 Shapley values of each row, in feature order.

    Runs as an Arrow-batched pandas UDF; the path tables travel once per
    executor as a broadcast variable.
    """
    cols = cols or {f: F.col(f) for f in ensemble.features}
    shared = spark.sparkContext.broadcast(ensemble.shap_tables())

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _shap(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        tables = shared.value
        for series in batches:
            x = np.column_stack(
                [s.to_numpy(dtype=np.float64, na_value=np.nan) for s in series]
            )
            yield pd.Series(list(tree_shap(tables, x)))

    return _shap(*[cols[f].cast("double") for f in ensemble.features])


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least one partition per core before a CPU-bound Python step.

    Input that arrives as one small file would otherwise run its UDF on a single core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def probability(margin: Column) -> Column:
    """1 / (1 + exp(-margin))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def base_value(nodes: DataFrame) -> DataFrame:
    """The expected margin: per tree, leaves weighted by cover over the root's cover, summed."""
    roots = nodes.where(F.col("node") == 0).select("tree", F.col("cover").alias("root_cover"))
    leaves = nodes.where(F.col("feature").isNull())
    return (
        leaves.join(F.broadcast(roots), "tree")
        .agg(F.sum(F.col("leaf_value") * F.col("cover") / F.col("root_cover")).alias("base_value"))
    )


def feature_importance(nodes: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Mean split gain per feature, normalised to sum to 1; unused features get 0.

    Rank 1 is the smallest importance (ties by feature position), the order a
    horizontal bar chart draws.
    """
    spark = nodes.sparkSession
    catalog = spark.createDataFrame(
        [(f, i) for i, f in enumerate(features)], "feature string, position int"
    )
    gains = nodes.where(F.col("feature").isNotNull()).groupBy("feature").agg(F.avg("gain").alias("g"))
    joined = catalog.join(F.broadcast(gains), "feature", "left").withColumn(
        "g", F.coalesce("g", F.lit(0.0))
    )
    from pyspark.sql.window import Window

    everything = Window.partitionBy()  # one row per model feature: a tiny single partition
    return joined.select(
        "feature",
        (F.col("g") / F.sum("g").over(everything)).alias("importance"),
        F.row_number().over(everything.orderBy("g", "position")).alias("rank"),
    )
