"""Payment totals as a stream of changes, and orders that got lost."""

import datetime as dt
import json
import random

from helpers import rows

from eventide.operators import changes
from eventide.plans import payments


def test_changes_between_two_versions_and_back(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("d", None)], "k string, v int")
    new = spark.createDataFrame([("a", 1), ("b", 5), (None, 4), ("e", None)], "k string, v int")
    found = changes.between(old, new, ["k"])
    assert set(map(tuple, found.collect())) == {
        ("-U", "b", 2), ("+U", "b", 5), ("-U", None, 3), ("+U", None, 4), ("-D", "d", None), ("+I", "e", None)}
    assert rows(changes.apply(old, found)) == rows(new)
    assert changes.between(new, new, ["k"]).count() == 0
