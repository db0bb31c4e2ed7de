"""Per-row explanations of saved models, for every row of a table.

Tree models: exact path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018).
The path-dependent value function of one tree is a sum over leaves of a
product game: for a leaf with value w and the features P on its path,

    v_leaf(S) = w * prod_{j in P} (o_j(x) if j in S else z_j),

where o_j(x) is 1 if x satisfies every split on j along the path and z_j is
the product of the cover ratios of those splits. The Shapley value of a
product game has a closed form over subset sizes. A leaf treats all rows that
meet the same splits alike, so with many rows the values are computed once
for each such outcome and looked up for each row; with few rows they come
from a polynomial product, vectorized over the rows. The tree
arrays are model parameters (bounded by the model size) shipped in the task
closure; rows never leave their partition.

Linear models: coefficient x (value - training mean) in log-odds, as plain
column expressions.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinrisk.models import bundle as BN

# Functions of this module run inside tasks; ship them by value so executors need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EFFECT_SCHEMA = T.StructType([
    T.StructField("hadm_id", T.LongType()), T.StructField("feature", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("effect", T.DoubleType()),
    T.StructField("base_value", T.DoubleType()), T.StructField("rank", T.IntegerType()),
    T.StructField("direction", T.StringType())])


# --- tree structure ------------------------------------------------------------------

def _stage_data_path(spark: SparkSession, data_dir: str, b: BN.Bundle) -> str:
    idx = len(b.model.stages) - 1
    return f"{BN.model_dir(spark, data_dir, b.name)}/pipeline/stages/{idx}_{b.classifier.uid}/data"


def load_trees(spark: SparkSession, data_dir: str, b: BN.Bundle) -> list[dict]:
    """Node arrays per tree from the saved model: feature, threshold, children, leaf value, cover."""
    rows = (spark.read.parquet(_stage_data_path(spark, data_dir, b))
            .select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.rawCount",
                    "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
                    "nodeData.split.leftCategoriesOrThreshold").collect())
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(r["treeID"], []).append(r)
    forest = b.kind == "forest"
    weights = list(b.classifier.treeWeights) if b.kind == "boosted" else [1.0] * len(by_tree)
    trees = []
    for tid in sorted(by_tree):
        nodes = sorted(by_tree[tid], key=lambda r: r["id"])
        n = len(nodes)
        feat = np.full(n, -1, dtype=np.int64)
        thr = np.zeros(n)
        left = np.full(n, -1, dtype=np.int64)
        right = np.full(n, -1, dtype=np.int64)
        value = np.zeros(n)
        cover = np.zeros(n)
        for r in nodes:
            i = r["id"]
            stats = list(r["impurityStats"])
            cover[i] = r["rawCount"]
            if r["leftChild"] >= 0:
                feat[i], thr[i] = r["featureIndex"], r["leftCategoriesOrThreshold"][0]
                left[i], right[i] = r["leftChild"], r["rightChild"]
            elif forest:
                value[i] = stats[1] / sum(stats) if sum(stats) > 0 else 0.0
            else:
                value[i] = r["prediction"]
        trees.append({"feat": feat, "thr": thr, "left": left, "right": right, "value": value, "cover": cover,
                      "weight": float(weights[tid]) if tid < len(weights) else 1.0})
    return trees


def leaf_paths(tree: dict) -> list[tuple[float, list[int], list[float], list[list[tuple[float, bool]]]]]:
    """For each leaf: (value, features on the path, z per feature, (threshold, goes_left) conditions per feature)."""
    out = []
    stack = [(0, {})]  # node, feature -> (z, [(thr, left)])
    while stack:
        node, acc = stack.pop()
        if tree["left"][node] < 0:
            feats = sorted(acc)
            out.append((float(tree["value"][node]), feats, [acc[f][0] for f in feats], [acc[f][1] for f in feats]))
            continue
        f, t = int(tree["feat"][node]), float(tree["thr"][node])
        parent = tree["cover"][node]
        for child, goes_left in ((tree["left"][node], True), (tree["right"][node], False)):
            ratio = tree["cover"][child] / parent if parent > 0 else 0.0
            nxt = dict(acc)
            z, conds = nxt.get(f, (1.0, []))
            nxt[f] = (z * ratio, conds + [(t, goes_left)])
            stack.append((int(child), nxt))
    return out


def compile_model(trees: list[dict], scale: float) -> tuple[list, float]:
    """Leaf path lists per tree with the output scale folded in, and the base value."""
    compiled, base = [], 0.0
    for tr in trees:
        w = tr["weight"] * scale
        paths = leaf_paths(tr)
        compiled.append([(v * w, feats, np.array(z), conds) for v, feats, z, conds in paths])
        for v, _, z, _ in paths:
            base += v * w * float(np.prod(z)) if len(z) else v * w
    return compiled, base


def _size_weights(k: int) -> np.ndarray:
    return np.array([math.factorial(s) * math.factorial(k - 1 - s) / math.factorial(k) for s in range(k)])


def leaf_groups(compiled: list) -> dict[int, tuple]:
    """Leaves of all trees grouped by the number of distinct features on their path.

    Per group: weights (L,), path features (L, k), cover products z (L, k) and
    the interval (lo, hi] each path feature must fall in (the splits on one
    feature along a path form one interval).
    """
    by_k: dict[int, list] = {}
    for paths in compiled:
        for w, feats, z, conds in paths:
            if feats and w != 0.0:
                by_k.setdefault(len(feats), []).append((w, feats, z, conds))
    groups = {}
    for k, leaves in by_k.items():
        L = len(leaves)
        W, Fi, Z = np.zeros(L), np.zeros((L, k), dtype=np.int64), np.zeros((L, k))
        LO, HI = np.full((L, k), -np.inf), np.full((L, k), np.inf)
        for i, (w, feats, z, conds) in enumerate(leaves):
            W[i], Fi[i], Z[i] = w, feats, z
            for a, cs in enumerate(conds):
                for t, goes_left in cs:
                    if goes_left:
                        HI[i, a] = min(HI[i, a], t)
                    else:
                        LO[i, a] = max(LO[i, a], t)
        groups[k] = (W, Fi, Z, LO, HI)
    return groups


def _integration_points(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Gauss-Legendre points and weights on [0, 1], by Newton's method; exact for polynomials of degree 2n - 1."""
    x = np.cos(np.pi * (np.arange(1, n + 1) - 0.25) / (n + 0.5))
    for _ in range(20):
        before, p = np.ones(n), x
        for j in range(2, n + 1):
            before, p = p, ((2 * j - 1) * x * p - (j - 1) * before) / j
        slope = n * (x * p - before) / (x * x - 1)
        x = x - p / slope
    return (x + 1) / 2, 1 / ((1 - x * x) * slope ** 2)


def outcome_values(absent: np.ndarray, k: int) -> np.ndarray:
    """Shapley value of each path feature for each outcome, per leaf of weight 1: (k, leaves, 2^k).

    An outcome has one bit per path feature, the first one highest: does the row meet the splits on it? ``absent``
    (leaves, 2^k) has the shares of the outcomes among the rows that stand in for absent features. The Shapley value is
    the mean change a feature makes when every other one is present with chance t, over t from 0 to 1: a polynomial
    of degree k - 1, so a few points give its exact integral.
    """
    out = np.zeros((k, *absent.shape))

    def halves(table: np.ndarray, feature: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sides = table.reshape(-1, 2, 2 ** (k - 1 - feature))
        return sides[:, 0], sides[:, 1], np.empty_like(sides)

    def fill(table: np.ndarray, features: range, t: float, share: float) -> None:
        if len(features) == 1:
            unmet, met, change = halves(table, features[0])
            change[:, 0], change[:, 1] = -share * met, share * unmet
            out[features[0]] += change.reshape(absent.shape)
            return
        middle = len(features) // 2
        for own, others in ((features[:middle], features[middle:]), (features[middle:], features[:middle])):
            mixed = table
            for feature in others:
                unmet, met, both = halves(mixed, feature)
                both[:, 0], both[:, 1] = (1 - t) * met, t * unmet + met
                mixed = both
            fill(mixed, own, t, share)

    for t, share in zip(*_integration_points((k + 1) // 2)):
        fill(absent, range(k), float(t), float(share))
    return out


def looked_up_values(groups: dict[int, tuple], X: np.ndarray, background: np.ndarray | None = None) -> np.ndarray:
    """Shapley values (rows, features) of the leaf groups, looked up by each row's outcome at each leaf.

    Absent features follow the cover ratios of the leaf's path or, if given, the ``background`` rows.
    """
    n, d = X.shape
    phi = np.zeros((d, n))
    cuts = [np.unique(np.concatenate([[-np.inf, np.inf], *[side[Fi == f] for _, Fi, _, *sides in groups.values() for side in sides]]))
            for f in range(d)]

    def outcomes_of(rows: np.ndarray):
        at = [np.searchsorted(cuts[f], rows[:, f]).astype(np.min_scalar_type(len(cuts[f]))) for f in range(d)]
        met: dict[tuple, np.ndarray] = {}  # many leaves share an interval

        def outcomes(path: list[tuple]) -> np.ndarray:
            bits = np.zeros(len(rows), dtype=np.min_scalar_type(2 ** len(path) - 1))
            for interval in path:
                if interval not in met:
                    f, low, high = interval
                    met[interval] = ((at[f] > low) & (at[f] <= high)).view(np.uint8)
                bits += bits
                bits |= met[interval]
            return bits.astype(np.intp)

        return outcomes

    parts = [(phi[:, part], outcomes_of(X[part])) for part in _slices(n)]  # rows whose values fit the processor's cache
    absent_outcomes = None if background is None else outcomes_of(background)
    for k, (W, Fi, Z, LO, HI) in groups.items():
        above, upto = np.zeros(Fi.shape, dtype=np.int64), np.zeros(Fi.shape, dtype=np.int64)
        for f in range(d):
            own = Fi == f
            above[own], upto[own] = np.searchsorted(cuts[f], LO[own]), np.searchsorted(cuts[f], HI[own])
        paths = [list(zip(*path)) for path in zip(Fi.tolist(), above.tolist(), upto.tolist())]
        step = max(1, 2 ** 16 >> k)  # leaves whose tables fit the processor's cache
        for start in range(0, len(W), step):
            some = paths[start:start + step]
            if absent_outcomes is None:
                absent = np.ones((len(some), 1))
                for z in Z[start:start + step].T:
                    absent = (absent[:, :, None] * np.stack([1 - z, z], axis=1)[:, None, :]).reshape(len(some), -1)
            else:
                absent = np.stack([np.bincount(absent_outcomes(path), minlength=2 ** k) for path in some]) / len(background)
            values = outcome_values(absent * W[start:start + step, None], k)
            for sums, outcomes in parts:
                found = np.empty(sums.shape[1])
                for leaf, path in enumerate(some):
                    met = outcomes(path)
                    for place, (f, _, _) in enumerate(path):
                        sums[f] += values[place, leaf].take(met, out=found, mode="clip")
    return phi.T


def shap_values(compiled, X: np.ndarray, chunk: int = 32) -> np.ndarray:
    """Path-dependent Shapley values, shape (rows, features), for compiled trees or their leaf groups.

    Leaves with fewer outcomes than there are rows are looked up. The others are vectorized over a chunk of rows and
    all leaves with the same path length at once; the Python loop runs over path lengths and positions only.
    """
    groups = compiled if isinstance(compiled, dict) else leaf_groups(compiled)
    n, d = X.shape
    phi = looked_up_values({k: g for k, g in groups.items() if 2 ** k <= n}, X)
    for k, (W, Fi, Z, LO, HI) in groups.items():
        if 2 ** k <= n:
            continue
        sw = _size_weights(k)
        onehot = [np.eye(d)[Fi[:, a]] for a in range(k)]
        for start in range(0, n, chunk):
            V = X[start:start + chunk][:, Fi]
            O = ((V > LO[None]) & (V <= HI[None])).astype(float)
            for a in range(k):
                coef = np.zeros(O.shape)
                coef[..., 0] = 1.0
                for b in range(k):
                    if b == a:
                        continue
                    nxt = coef * Z[None, :, b, None]
                    nxt[..., 1:] += coef[..., :-1] * O[..., b:b + 1]
                    coef = nxt
                contrib = W[None, :] * (O[..., a] - Z[None, :, a]) * (coef * sw[None, None, :]).sum(axis=2)
                phi[start:start + chunk] += contrib @ onehot[a]
    return phi


def tree_output_scale(b: BN.Bundle) -> float:
    """Forests average tree probabilities; boosted trees are explained in log-odds (2 x margin)."""
    if b.kind == "forest":
        return 1.0 / max(len(b.classifier.trees), 1)
    return 2.0


def model_inputs(b: BN.Bundle, rows: DataFrame) -> DataFrame:
    """(hadm_id, x array) with x the model's input vector (after codes and median fill)."""
    prep = b.model.stages[:-1]
    out = rows
    for st in prep:
        out = st.transform(out)
    return out.select(F.col("hadm_id").cast("long"), vector_to_array("features").alias("x"))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before a compute-heavy Python stage.

    Adaptive execution merges small shuffle outputs into few partitions, which
    suits cheap operators but would leave one Python worker with all the
    work; an explicit partition count is never merged. Each task prepares the
    model's leaves first, so there are not many more tasks than cores.
    """
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism)


def row_blocks(batches, rows: int = 32_768):
    """(hadm_id, x) arrays of up to about ``rows`` rows from the batches of a task, so that work done per block is shared by many rows."""
    ids, xs, held = [], [], 0
    for pdf in batches:
        if len(pdf) == 0:
            continue
        ids.append(pdf["hadm_id"].to_numpy())
        xs.append(np.vstack(pdf["x"].to_numpy()).astype(float))
        held += len(pdf)
        if held >= rows:
            yield np.concatenate(ids), np.concatenate(xs)
            ids, xs, held = [], [], 0
    if held:
        yield np.concatenate(ids), np.concatenate(xs)


def _slices(n: int, rows: int = 4096):
    return (slice(start, start + rows) for start in range(0, n, rows))


def _ranked(hadm: np.ndarray, X: np.ndarray, phi: np.ndarray, base: float, names: list[str]) -> pd.DataFrame:
    n, d = phi.shape
    order = np.argsort(-np.abs(phi), axis=1, kind="stable")
    ranks = np.empty_like(order)
    rows = np.arange(n)[:, None]
    ranks[rows, order] = np.arange(1, d + 1)[None, :]
    return pd.DataFrame({
        "hadm_id": np.repeat(hadm, d), "feature": np.tile(np.array(names, dtype=object), n),
        "value": X.reshape(-1), "effect": phi.reshape(-1), "base_value": np.full(n * d, base),
        "rank": ranks.reshape(-1).astype("int32"),
        "direction": np.where(phi.reshape(-1) > 0, "increases", "decreases")})


def tree_effects(spark: SparkSession, data_dir: str, b: BN.Bundle, rows: DataFrame) -> DataFrame:
    """Long (hadm_id, feature, value, effect, base_value, rank, direction) TreeSHAP table."""
    compiled, base = compile_model(load_trees(spark, data_dir, b), tree_output_scale(b))
    groups = leaf_groups(compiled)
    names = list(b.features)

    def explain(batches):
        for hadm, X in row_blocks(batches):
            phi = shap_values(groups, X)
            for part in _slices(len(X)):
                yield _ranked(hadm[part], X[part], phi[part], base, names)

    return spread(model_inputs(b, rows)).mapInPandas(explain, EFFECT_SCHEMA)


def linear_effects(b: BN.Bundle, rows: DataFrame) -> DataFrame:
    """coefficient x (value - training mean) in log-odds, base = intercept + sum of coefficient x mean."""
    coef = b.classifier.coefficients.toArray().tolist()
    means = b.train_means or [0.0] * len(coef)
    base = float(b.classifier.intercept + sum(c * m for c, m in zip(coef, means)))
    x = model_inputs(b, rows)
    items = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(n).alias("feature"), F.col("x")[i].alias("value"),
                               (F.lit(c) * (F.col("x")[i] - F.lit(m))).alias("effect"))
                      for i, (n, c, m) in enumerate(zip(b.features, coef, means))])
    ranked = F.array_sort(items, lambda l, r: F.when(F.abs(l["effect"]) > F.abs(r["effect"]), -1)
                          .when(F.abs(l["effect"]) < F.abs(r["effect"]), 1)
                          .otherwise(l["pos"] - r["pos"]))
    out = x.select("hadm_id", F.posexplode(ranked).alias("_r", "e"))
    return out.select("hadm_id", F.col("e.feature").alias("feature"), F.col("e.value").alias("value"),
                      F.col("e.effect").alias("effect"), F.lit(base).alias("base_value"),
                      (F.col("_r") + 1).cast("int").alias("rank"),
                      F.when(F.col("e.effect") > 0, "increases").otherwise("decreases").alias("direction"))


def explain(spark: SparkSession, data_dir: str, b: BN.Bundle, rows: DataFrame) -> DataFrame:
    if b.kind in ("forest", "boosted"):
        return tree_effects(spark, data_dir, b, rows)
    if b.kind == "linear":
        return linear_effects(b, rows)
    raise ValueError(f"no explainer for model kind {b.kind}")


def model_output(b: BN.Bundle, rows: DataFrame) -> DataFrame:
    """(hadm_id, output): probability for forests, log-odds otherwise (the unit effects add up to)."""
    scored = b.model.transform(rows).select(F.col("hadm_id").cast("long"), "probability", "rawPrediction")
    if b.kind == "forest":
        return scored.select("hadm_id", vector_to_array("probability")[1].alias("output"))
    raw = vector_to_array("rawPrediction")[1]
    return scored.select("hadm_id", (raw * 2.0 if b.kind == "boosted" else raw).alias("output"))


# --- kernel SHAP ---------------------------------------------------------------------------

def numpy_predictor(spark: SparkSession, data_dir: str, b: BN.Bundle):
    """A function (rows x features array) -> positive-class probability, from the saved model parameters."""
    if b.kind == "linear":
        coef = b.classifier.coefficients.toArray().astype(float)
        intercept = float(b.classifier.intercept)
        return lambda Z: 1.0 / (1.0 + np.exp(-(Z @ coef + intercept)))
    trees = load_trees(spark, data_dir, b)
    kind = b.kind

    def predict(Z: np.ndarray) -> np.ndarray:
        total = np.zeros(len(Z))
        for tr in trees:
            node = np.zeros(len(Z), dtype=np.int64)
            active = tr["left"][node] >= 0
            while active.any():
                idx = np.nonzero(active)[0]
                cur = node[idx]
                go_left = Z[idx, tr["feat"][cur]] <= tr["thr"][cur]
                node[idx] = np.where(go_left, tr["left"][cur], tr["right"][cur])
                active = tr["left"][node] >= 0
            total += tr["weight"] * tr["value"][node]
        if kind == "forest":
            return total / len(trees)
        return 1.0 / (1.0 + np.exp(-2.0 * total))

    return predict


def coalition_plan(d: int, samples: int = 500, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """(masks, weights) of the shared coalition set for Kernel SHAP (Lundberg and Lee, 2017).

    Every coalition of sizes 1, 2, d-2 and d-1 with its exact kernel weight,
    and ``samples`` coalitions of the middle sizes, if there are any, drawn by
    kernel weight in complement pairs sharing the remaining weight.
    """
    from itertools import combinations
    def kernel(s: int) -> float:
        return (d - 1) / (math.comb(d, s) * s * (d - s))
    masks, weights = [], []
    full = sorted({s for s in (1, 2, d - 2, d - 1) if 0 < s < d})
    for s in full:
        for c in combinations(range(d), s):
            m = np.zeros(d, dtype=bool)
            m[list(c)] = True
            masks.append(m)
            weights.append(kernel(s))
    middle = [s for s in range(1, d) if s not in full]
    if middle:
        mass = np.array([(d - 1) / (s * (d - s)) for s in middle])
        rng = np.random.default_rng(seed)
        pairs = max(samples // 2, 1)
        sizes = rng.choice(middle, size=pairs, p=mass / mass.sum())
        share = mass.sum() / (2 * pairs)
        for s in sizes:
            m = np.zeros(d, dtype=bool)
            m[rng.choice(d, size=s, replace=False)] = True
            masks += [m, ~m]
            weights += [share, share]
    return np.array(masks), np.array(weights)


def _solve_small(A: np.ndarray, B: np.ndarray) -> np.ndarray:
    """A^-1 B by Gauss-Jordan elimination with partial pivoting, in elementwise numpy.

    The systems here are features x features; avoiding the LAPACK and BLAS
    thread pools keeps this safe inside a driver that also hosts the JVM.
    """
    A = A.astype(float).copy()
    B = B.astype(float).copy()
    n = A.shape[0]
    for c in range(n):
        p = c + int(np.argmax(np.abs(A[c:, c])))
        if p != c:
            A[[c, p]] = A[[p, c]]
            B[[c, p]] = B[[p, c]]
        piv = A[c, c]
        A[c] = A[c] / piv
        B[c] = B[c] / piv
        for r in range(n):
            if r != c and A[r, c] != 0.0:
                f = A[r, c]
                A[r] = A[r] - f * A[c]
                B[r] = B[r] - f * B[c]
    return B


def kernel_solver(masks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """M such that phi[:-1] = M @ (y - z_last * delta) solves the additivity-constrained weighted least squares."""
    Z = masks.astype(float)
    Zp = Z[:, :-1] - Z[:, -1:]
    WZ = Zp * weights[:, None]
    gram = (Zp[:, :, None] * WZ[:, None, :]).sum(axis=0)
    return _solve_small(gram, WZ.T)


def kernel_shap_values(predict, X: np.ndarray, background: np.ndarray, masks: np.ndarray,
                       solver: np.ndarray) -> tuple[np.ndarray, float]:
    """Kernel SHAP estimates (rows x features) of v(S) = mean_b f(x_S, b_rest), and v(empty)."""
    n, d = X.shape
    nb = len(background)
    v0 = float(predict(background).mean())
    z_last = masks[:, -1].astype(float)
    phi = np.zeros((n, d))
    for r in range(n):
        x = X[r]
        hybrid = np.where(masks[:, None, :], x[None, None, :], background[None, :, :]).reshape(-1, d)
        vs = predict(hybrid).reshape(len(masks), nb).mean(axis=1)
        delta = float(predict(x[None, :])[0]) - v0
        head = (solver * (vs - v0 - z_last * delta)[None, :]).sum(axis=1)
        phi[r, :-1] = head
        phi[r, -1] = delta - head.sum()
    return phi, v0


def _leaf_table(compiled: list, d: int) -> tuple[np.ndarray, np.ndarray, list]:
    """Leaves of all trees as padded (features, weight) arrays plus their split conditions."""
    leaves = [(w, feats, conds) for paths in compiled for w, feats, _, conds in paths if feats]
    kmax = max((len(f) for _, f, _ in leaves), default=1)
    feat = np.full((len(leaves), kmax), d, dtype=np.int64)
    weight = np.zeros(len(leaves))
    for i, (w, f, _) in enumerate(leaves):
        feat[i, :len(f)] = f
        weight[i] = w
    return feat, weight, [c for _, _, c in leaves]


def _satisfied(X: np.ndarray, feat: np.ndarray, conds: list) -> np.ndarray:
    """(rows, leaves, kmax) booleans: does the row meet every split on that path feature (padding: True)."""
    n = len(X)
    out = np.ones((n, feat.shape[0], feat.shape[1]), dtype=bool)
    for li, cl in enumerate(conds):
        for a, cs in enumerate(cl):
            col = X[:, feat[li, a]]
            ok = np.ones(n, dtype=bool)
            for t, goes_left in cs:
                ok &= (col <= t) if goes_left else (col > t)
            out[:, li, a] = ok
    return out


def interventional_tree_shap(compiled: list, d: int, X: np.ndarray, background: np.ndarray) -> np.ndarray:
    """Exact Shapley values of v(S) = mean_b f(x_S, b_rest) for a sum of trees.

    Per leaf and background row the game is 'w if S holds every path feature
    where only x meets the splits and none where only b does' (zero if a
    feature meets neither); its Shapley value is w (|A|-1)! |B|! / (|A|+|B|)!
    for features in A and -w |A|! (|B|-1)! / (|A|+|B|)! for features in B.
    Leaves with fewer outcomes than there are such pairs of rows are looked up.
    """
    pairs = len(X) * len(background)
    looked_up = looked_up_values({k: g for k, g in leaf_groups(compiled).items() if 2 ** k <= pairs}, X, background)
    compiled = [[path for path in paths if 2 ** len(path[1]) > pairs] for paths in compiled]
    if not any(compiled):
        return looked_up
    feat, weight, conds = _leaf_table(compiled, d)
    fact = np.array([math.factorial(i) for i in range(feat.shape[1] + 2)], dtype=float)
    Ob = _satisfied(background, feat, conds)
    Ox_all = _satisfied(X, feat, conds)
    phi = np.zeros((len(X), d))
    for r in range(len(X)):
        Ox = Ox_all[r][None, :, :]
        valid = (Ox | Ob).all(axis=2)
        A, B = Ox & ~Ob, ~Ox & Ob
        na, nb_ = A.sum(axis=2), B.sum(axis=2)
        tot = na + nb_
        ca = np.where(valid & (na > 0), weight[None, :] * fact[np.maximum(na - 1, 0)] * fact[nb_] / fact[tot], 0.0)
        cb = np.where(valid & (nb_ > 0), -weight[None, :] * fact[na] * fact[np.maximum(nb_ - 1, 0)] / fact[tot], 0.0)
        contrib = (A * ca[:, :, None] + B * cb[:, :, None]).sum(axis=0) / len(background)
        phi[r] = np.bincount(feat.reshape(-1), weights=contrib.reshape(-1), minlength=d + 1)[:d]
    return phi + looked_up


def kernel_effects(spark: SparkSession, data_dir: str, b: BN.Bundle, rows: DataFrame, background_rows: DataFrame,
                   samples: int = 500) -> DataFrame:
    """Long (hadm_id, feature, effect, base_value) Shapley table of the positive-class probability
    against a background sample: exact for forests (whose probability is a sum of trees), Kernel SHAP
    estimates for other models.

    The background (at most a fixed number of rows, collected once) and the
    coalition plan are shared by every task; each row's estimate is computed
    where the row lives.
    """
    predict = numpy_predictor(spark, data_dir, b)
    bg = np.array([r["x"] for r in model_inputs(b, background_rows).collect()], dtype=float)
    masks, weights = coalition_plan(len(b.features), samples)
    solver = kernel_solver(masks, weights)
    names = list(b.features)
    forest = None
    if b.kind == "forest":
        forest = compile_model(load_trees(spark, data_dir, b), tree_output_scale(b))[0]
    schema = T.StructType([T.StructField("hadm_id", T.LongType()), T.StructField("feature", T.StringType()),
                           T.StructField("effect", T.DoubleType()), T.StructField("base_value", T.DoubleType())])

    def explain_batch(batches):
        d = len(names)
        for hadm, X in row_blocks(batches):
            if forest is not None:
                phi, v0 = interventional_tree_shap(forest, d, X, bg), float(predict(bg).mean())
            else:
                phi, v0 = kernel_shap_values(predict, X, bg, masks, solver)
            for part in _slices(len(X)):
                n = len(hadm[part])
                yield pd.DataFrame({"hadm_id": np.repeat(hadm[part], d), "feature": np.tile(np.array(names, dtype=object), n),
                                    "effect": phi[part].reshape(-1), "base_value": np.full(n * d, v0)})

    return spread(model_inputs(b, rows)).mapInPandas(explain_batch, schema)
