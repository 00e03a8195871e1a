"""Properties: ledger results do not depend on how the input is partitioned or ordered."""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daybook.operators.ledger import current_ledger, daily_product_store_sales, stock_on_hand
from daybook.schemas import ddl_of

T0 = dt.datetime(2026, 1, 1, 8, 0, 0)

# Made-up ledger versions: few line ids so versions collide, a hot product, days that may
# be missing or lie after the posting date, and exact repeats.
version = st.tuples(
    st.integers(0, 6),                                   # line_id
    st.one_of(st.none(), st.integers(-2, 3)),            # business day offset from the posting day
    st.sampled_from(["BREAD", "BREAD", "MILK", "EGG "]),
    st.sampled_from([(1, 1, 0, 1), (0, 1, 1, 3), (0, 0, 0, 13), (2, 6, 0, 17)]),
    st.integers(-3, 9),                                   # quantity
    st.integers(0, 48),                                   # posting hour
    st.sampled_from([101, 102, 5]),
)


def rows_of(draws):
    out = []
    for line, off, sku, (d, k, r, t), q, hour, loc in draws:
        posted = T0 + dt.timedelta(hours=hour)
        day = None if off is None else posted.date() - dt.timedelta(days=off)
        out.append((line, day, sku, d, k, r, t, decimal.Decimal(q), decimal.Decimal(q * 2), None,
                    loc if d in (0, 2) else 0, loc if d in (1, 2) else 0, "MGZ1", line, "", "0", posted))
    return out


def canon(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(version, min_size=1, max_size=25), st.integers(1, 5))
def test_ledger_results_ignore_partitioning(spark, draws, parts):
    rows = rows_of(draws)
    # Copies of a version agree on every column, as the extract promises.
    unique = list({(r[0], r[-1]): r for r in rows}.values())
    rows = unique + [unique[0]]
    one = spark.createDataFrame(rows, ddl_of("movements")).coalesce(1)
    many = spark.createDataFrame(list(reversed(rows)), ddl_of("movements")).repartition(parts)
    for f in (current_ledger,
              lambda m: daily_product_store_sales(current_ledger(m)),
              lambda m: stock_on_hand(current_ledger(m), T0.date() + dt.timedelta(days=1))):
        assert canon(f(one)) == canon(f(many))
