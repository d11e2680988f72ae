"""A builder of small document tables; all texts in these tests are made up for them."""

import pytest


@pytest.fixture
def docs(spark):
    """Make a documents table from texts, or from (doc_id, text) pairs, over a few partitions."""

    def make(texts, **columns):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        extra = [dict(zip(columns, values)) for values in zip(*columns.values())] or [{}] * len(rows)
        data = [(*r, *e.values()) for r, e in zip(rows, extra)]
        schema = "doc_id long, text string" + "".join(
            f", {c} {'int' if v and isinstance(v[0], int) else 'string'}" for c, v in columns.items())
        return spark.createDataFrame(data, schema).repartition(3)

    return make
