"""Properties of the body reader over generated JSON documents."""

from __future__ import annotations

import hashlib
import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from snapshot_ledger.functions.json_text import inspect_text

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**20), max_value=10**20),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=8),
)
documents = st.recursive(
    scalars,
    lambda children: st.one_of(st.lists(children, max_size=4), st.dictionaries(st.text(max_size=5), children, max_size=4)),
    max_leaves=20,
)


def shuffled(value, rng):
    if isinstance(value, dict):
        items = list(value.items())
        rng.shuffle(items)
        return {k: shuffled(v, rng) for k, v in items}
    if isinstance(value, list):
        return [shuffled(v, rng) for v in value]
    return value


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.text(max_size=5), documents, max_size=6), st.integers(0, 2**32))
def test_digest_ignores_key_order_and_spacing(doc, seed):
    text = json.dumps(doc)
    other = json.dumps(shuffled(doc, random.Random(seed)), indent=2, ensure_ascii=False)
    first, second = inspect_text(text), inspect_text(other)
    assert first[0] and second[0]
    assert first[3] == second[3] == hashlib.sha256(json.dumps(doc, sort_keys=True).encode()).hexdigest()
    assert first[1] == "object" and first[2] == len(doc)
    assert json.loads(first[4]) == doc
