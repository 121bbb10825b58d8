"""Order parsing and revenue variants on hand-traced lines (all made up for the tests)."""

from conftest import log_line, write_table

from salesrank.plans import revenue

FRAGMENTS = [
    ";act=order;uid=;plist=A,2,100;",
    ";act=order;uid=;plist=A,1,150,B,3,10;",
    ";act=cart;uid=;plist=A,9,100;",
    ";act=order;uid=;plist=;",
    ";uid=U1;act=order;plist=C,1,30;",
    ";act=order;plist=D,1,5,E,2;",
    ";act=order;plist=F,x,5,G,2,7;",
    ";act=order;plist=H,1,8,,;",
    ";act=order;plist=I, 1,8;",
    ";act=order;plist=J,-1,8;",
    ";act=other;plist=K,1,9;",
    ";act=order;plist=L,50000,50000;",
    ";act=order;plist=M,1,2000000000,M,1,2000000000;",
    ";act=order;plist=N;",
    ";act=order;uid=;",
    ";act=order;plist=A,1;",
]


def _log(spark, folder):
    rows = [("f1", i * 1000, log_line(frag)) for i, frag in enumerate(FRAGMENTS)]
    # A copy of one line landed twice, and a line of another file: copies count once.
    rows.append(("f1", 0, log_line(FRAGMENTS[0])))
    return write_table(spark, rows, "log_file string, byte_offset bigint, value string", folder, "weblog")


def test_flagship_totals_and_ranks(spark, scratch):
    d = _log(spark, scratch)
    totals = {r.pid: r.revenue for r in revenue.product_revenue_totals(spark, d).collect()}
    assert totals == {
        "M": 4_000_000_000, "L": 2_500_000_000, "A": 350, "B": 30, "C": 30, "G": 14, "H": 8, "D": 5, "J": -8,
    }
    top = revenue.top_products_by_revenue(spark, d, k=4).collect()
    assert [(r.rank, r.pid) for r in top] == [("01", "M"), ("02", "L"), ("03", "A"), ("04", "B")]


def test_report_file_lists_rank_and_pid(spark, scratch):
    d = _log(spark, scratch)
    out = f"{scratch}/run"
    revenue.top_products_by_revenue(spark, d, k=3, out=out)
    lines = [r.value for r in spark.read.text(f"{out}/report").collect()]
    assert lines == ["01,M", "02,L", "03,A"]


def test_order_counts(spark, scratch):
    d = _log(spark, scratch)
    assert revenue.count_order_events(spark, d).first().orders == 13
    from salesrank.plans import traffic

    assert traffic.filter_action_prefix(spark, d).count() == 15


def test_keep_zero_and_first_price(spark, scratch):
    d = _log(spark, scratch)
    zero = {r.pid: r.revenue for r in revenue.revenue_keep_zero(spark, d).collect()}
    assert zero["E"] == 0 and zero["F"] == 0 and zero["I"] == 0 and zero["A"] == 350
    first = {r.pid: r.revenue for r in revenue.revenue_first_price(spark, d).collect()}
    assert first["A"] == 400
    assert {k: v for k, v in first.items() if k != "A"} == {
        "M": 4_000_000_000, "L": 2_500_000_000, "B": 30, "C": 30, "G": 14, "H": 8, "D": 5, "J": -8,
    }


def test_audit_faults(spark, scratch):
    d = _log(spark, scratch)
    faults = {(r.byte_offset // 1000 + 1, r.reason, r.item_pos) for r in revenue.audit_malformed_orders(spark, d).collect()}
    assert faults == {
        (6, "ragged_list", None), (14, "ragged_list", None), (16, "ragged_list", None),
        (6, "bad_item", 2), (7, "bad_item", 1), (9, "bad_item", 1), (16, "bad_item", 1),
        (15, "missing_plist", None),
    }


def test_product_quantity_total(spark, scratch):
    d = _log(spark, scratch)
    row = revenue.product_quantity_total(spark, d, "A", 7).first()
    assert (row.quantity, row.amount) == (3, 21)
    none = revenue.product_quantity_total(spark, d, "ZZ", 7).first()
    assert (none.quantity, none.amount) == (0, 0)


def test_order_size_distribution(spark, scratch):
    d = _log(spark, scratch)
    dist = {r["items"]: r.orders for r in revenue.order_size_distribution(spark, d).collect()}
    # 0 valid: plist=; , I, N, missing list, A,1 ; 1 valid: A, C, D, G, H, J, L ; 2 valid: A+B, M+M
    assert dist == {0: 5, 1: 7, 2: 2}


def test_co_purchased_pairs(spark, scratch):
    d = _log(spark, scratch)
    pairs = {(r.pid_a, r.pid_b): r.orders for r in revenue.co_purchased_pairs(spark, d).collect()}
    assert pairs == {("A", "B"): 1}
