"""Retail counting and validation on hand-traced lines (made up for the tests)."""

from conftest import write_table

from salesrank.plans import retail

LINES = [
    "when,id,age,area,class, Item, num,cost,price",
    "d1,c1,E,H,100,111  ,2,20,27",
    "d1,c2,E,H,100,111,3,20,27",
    ",c3,E,H,100,111,1,20,27",
    "d2,c4,E,H,100,4710000000001,5,20,27",
    "d2,c5,E,H,100,222,x,20,27",
    "d2,c6,E,H,100,0111,4,20,27",
    "d2,c7",
]


def _retail(spark, folder, lines=LINES):
    rows = [("s.csv", i + 1, v) for i, v in enumerate(lines)]
    return write_table(spark, rows, "src_file string, line_no bigint, value string", folder, "retail_lines")


def test_quantity_by_item(spark, scratch):
    d = _retail(spark, scratch)
    assert {r.item: r.quantity for r in retail.quantity_by_item(spark, d).collect()} == {"111": 6, "0111": 4}


def test_count_by_item_and_nonnull_variant(spark, scratch):
    d = _retail(spark, scratch)
    counts = {r.item: r["count"] for r in retail.count_by_item(spark, d).collect()}
    assert counts == {"111": 2, "111  ": 1, " Item": 1, "0111": 1, "222": 1, "4710000000001": 1, None: 1}
    ranked = {r.item: r.rank for r in retail.top_items_ranked(spark, d, k=3).collect()}
    # counts skipping rows without a first field: 111 -> 1, all others 1; ties share rank 1.
    assert set(ranked.values()) == {1} and len(ranked) == 3


def test_ties_and_rank_styles(spark, scratch):
    lines = [f"d,c,E,H,1,{item},1,1,1" for item, n in [("a", 5), ("b", 3), ("c", 3), ("d", 2), ("e", 2)] for _ in range(n)]
    d = _retail(spark, scratch, lines)
    top = retail.top_items_by_count(spark, d, k=4).collect()
    assert [r.item for r in top] == ["a", "b", "c", "d"]
    assert [(r.rank, r.item) for r in retail.top_items_row_number(spark, d, k=4).collect()] == [
        (1, "a"), (2, "b"), (3, "c"), (4, "d"),
    ]
    gaps = {r.item: r.rank for r in retail.top_items_ranked(spark, d, k=4).collect()}
    assert gaps == {"a": 1, "b": 2, "c": 2, "d": 4}


def test_validation_reasons(spark, scratch):
    lines = [
        "\ufeffdate_time,id,age,area,item_class,item,num,cost,price",
        "2031-03-03 00:00:00,00000001,E,C,1,90000001,2,10,20",
        "2031-02-30 00:00:00,00000001,E,C,1,90000001,2,10,20",
        "2031-03-03 00:00:00,00000001,E,C,1,9000 0001,2,10,20",
        "2031-03-03 00:00:00,00000001,E,C,1,90000001,1.5,10,20",
        "2031-03-03 00:00:00,00000001,E,C,1,90000001,2,10,x",
        "2031-03-03 00:00:00,00000001,E,C,1,90000001,2,10,20,extra",
        "2031-03-03 00:00:00,00000001,\\N,,1, 90000001 ,-2,-10,-20\r",
    ]
    d = _retail(spark, scratch, lines)
    reasons = {r.line_no: r.reason for r in retail.audit_retail_rows(spark, d).collect()}
    assert reasons == {1: "bad_date", 3: "bad_date", 4: "bad_item", 5: "bad_num", 6: "bad_amount", 7: "field_count"}
    typed = {r.line_no: r for r in retail.valid_rows(spark, d).collect()}
    assert set(typed) == {2, 8}
    assert typed[8].age == "\\N" and typed[8].area is None and typed[8].item == "90000001" and typed[8].price == -20
    returns = retail.returns_by_item(spark, d).collect()
    assert [(r.item, r.return_lines, r.returned_units, r.returned_value) for r in returns] == [("90000001", 1, 2, 20)]
