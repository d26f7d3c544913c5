import numpy as np
from brute import components

from eventide.llm.embeddings import _tiles, near_vectors, principal_axes, similar_pairs

SCHEMA = "vec_id long, embedding array<float>, label int, node string, key string"


def made_up_vectors():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + draw.normal(size=16) * (0.02 + 0.3 * (i % 5 > 1))).tolist(), int(i % 12 > 8), "x", None) for i in range(500)]
    rows += [(600 + i, rows[7][1], 0, None, None) for i in range(30)] + [(700, [3 * x for x in rows[7][1]], 0, None, None)]
    bad = [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [float("inf")], [1.0] * 15 + [None], []]
    rows += [(800 + i, v, 0, None, None) for i, v in enumerate(bad + bad)] + [(900, rows[7][1], None, None, None), (901, rows[7][1][:8], 0, None, None)]
    return rows


def brute(rows, least):
    links = []
    unit = []
    for _, v, label, *_ in rows:
        v = np.array(v if v else [np.nan], np.float32).astype(float) if v and None not in v else np.array([np.nan])
        norm = np.linalg.norm(v)
        unit.append(v / norm if label is not None and np.isfinite(norm) and norm else None)
    for i, a in enumerate(unit):
        for j, b in enumerate(unit[:i]):
            if a is not None and b is not None and rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b >= least:
                links.append((i, j))
    count = np.bincount(np.array(links).ravel(), minlength=len(rows))
    root = components(range(len(rows)), links)
    first = {}
    for i, r in enumerate(rows):
        first[root[i]] = min(r[0], first.get(root[i], r[0]))
    return sorted((r[0], int(count[i]), first[root[i]]) for i, r in enumerate(rows))


def test_links_and_components_match_brute_force(spark):
    rows = made_up_vectors()
    frame = spark.createDataFrame(rows, SCHEMA)
    want = brute(rows, 0.93)
    for block in (2048, 50):
        assert sorted(tuple(r) for r in near_vectors(frame, 0.93, block).collect()) == want
    assert 300 < sum(n > 0 for _, n, _ in want) < len(rows) - 20
    assert near_vectors(frame.limit(0)).count() == 0


def test_bounds_drop_no_pair():
    draw = np.random.default_rng(5)
    a, b = draw.normal(size=(400, 20)) ** 3, draw.normal(size=(300, 20)) ** 3
    b[:40] = a[:40] + 0.01
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    axes = np.linalg.eigh(a.T @ a)[1][:, ::-1]
    for least in (0.0, 0.5, 0.8, 0.95):
        assert set(zip(*similar_pairs(a, b, axes, least))) == set(zip(*np.nonzero(a @ b.T >= least)))


def test_clustered_vectors_meet_few_others(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(40, 24))
    sent = []
    for n in (3000, 6000):
        vectors = (centres[draw.integers(0, 40, n)] + draw.normal(size=(n, 24)) * 0.1).tolist()
        frame = spark.createDataFrame([(i, 1, 0, v) for i, v in enumerate(vectors)], "node long, copies long, label int, embedding array<float>")
        sent.append(_tiles(frame, *principal_axes(frame), 0.93, 128).count())
    assert sent[1] < 3 * sent[0]
