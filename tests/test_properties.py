"""Properties: allocation equals brute force on generated inputs; checkout
does not depend on how Spark partitions the work."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.operators.sequence import allocate_in_order

requests = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(1, 9)), min_size=1, max_size=60)
capacities = st.fixed_dictionaries({k: st.integers(0, 40) for k in "ABC"})


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=requests, caps=capacities, bucket=st.sampled_from([1, 4, 1 << 20]))
def test_allocation_equals_brute_force(spark, rows, caps, bucket):
    indexed = [(key, seq, qty) for seq, (key, qty) in enumerate(rows)]
    left, expected = dict(caps), set()
    for key, seq, qty in indexed:
        if qty <= left[key]:
            left[key] -= qty
            expected.add(seq)
    cand = spark.createDataFrame(indexed, "sku string, seq bigint, quantity int")
    cap = spark.createDataFrame(list(caps.items()), "sku string, cap int")
    got = allocate_in_order(cand, cap, bucket=bucket).collect()
    assert {r.seq for r in got} == expected
    used = {}
    for r in got:
        used[r.sku] = used.get(r.sku, 0) + r.quantity
    assert all(used.get(k, 0) <= caps[k] for k in caps)
