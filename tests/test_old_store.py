"""Differences of a store that replaces rows by report month equal those of carrying out its loads."""

from __future__ import annotations

from collections import Counter

import frames
from tallyline.operators import quality
from tallyline.plans.figures import store_by_report_month_differences
from tallyline.plans.layers import Layers
from tallyline.sources.tables import read_inputs


def test_differences_equal_a_replay(spark):
    inp = read_inputs(spark, frames.data_dir("sf0.001"))
    lay = Layers(inp, chosen=inp.requests.select("load_month", "run_id", "requested_at"))
    clean = quality.without_errors(lay.standardized, inp.registry).collect()
    loads: dict[int, set[int]] = {}
    for r in lay.loaded_files.collect():
        loads.setdefault(r.effective_run_id, set()).add(r.file_id)
    arrivals = [(f.load_month, f.received_at) for f in inp.files.collect()]
    store: list = []
    for q in sorted(inp.requests.collect(), key=lambda q: (q.requested_at, q.run_id)):
        if any(month == q.load_month and at <= q.requested_at for month, at in arrivals):
            store = [r for r in store if r.report_month != q.load_month]
            store += [r for r in clean if r.file_id in loads.get(q.run_id, ())]
    now = {r.file_id for r in Layers(inp).loaded_files.collect()}
    old, new = Counter(store), Counter(r for r in clean if r.file_id in now)
    want: dict = {}
    for rows, value, count in ((old, 0, None), (new, 1, None), (old - new, None, 2), (new - old, None, 3)):
        for r, n in rows.items():
            figure = want.setdefault((r.report_month, r.indicator_code), [0.0, 0.0, 0, 0])
            if count is None:
                figure[value] += n * r.value
            else:
                figure[count] += n
    got = {tuple(r)[:2]: tuple(r)[2:] for r in store_by_report_month_differences(inp).collect()}
    want = {k: v for k, v in want.items() if v[2] or v[3]}
    assert got.keys() == want.keys() and got
    for key, figure in want.items():
        assert all(abs(a - b) <= 1e-9 * max(1, abs(b)) for a, b in zip(got[key], figure))
