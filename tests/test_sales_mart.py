from datetime import date

from conftest import log_line, write_table

from salesrank.plans import sales_mart

LOG = "log_file string, byte_offset bigint, value string"
RETAIL = "src_file string, line_no bigint, value string"


def test_loading_a_day_again_replaces_that_day_only(spark, scratch):
    def load(units, days):
        folder = f"{scratch}/{units}"
        orders = [log_line(f";act=order;plist=P,{units},3;", f"0{d}/Mar/2031:01:00:00 +0800") for d in (3, 4)]
        write_table(spark, [("f", i, v) for i, v in enumerate([*orders, log_line(";act=order;", "no time")])], LOG, folder, "weblog")
        write_table(spark, [("r", 1, f"2031-03-04 00:00:00,1,A,B,2,77,{units},4,5"), ("r", 2, "short")], RETAIL, folder, "retail_lines")
        return {tuple(r) for r in sales_mart.daily_sales_mart(spark, folder, f"{scratch}/mart", days).collect()}

    third, fourth = date(2031, 3, 3), date(2031, 3, 4)
    assert load(1, [third, fourth]) == {("web", third, "P", 1, 3), ("web", fourth, "P", 1, 3), ("store", fourth, "77", 1, 5)}
    assert load(2, [fourth]) == {("web", third, "P", 1, 3), ("web", fourth, "P", 2, 6), ("store", fourth, "77", 2, 5)}
    rejected = {(r.channel, r.line, r.reason) for r in sales_mart.rejected_lines(spark, f"{scratch}/1").collect()}
    assert rejected == {("web", 2, "missing_plist"), ("web", 2, "bad_date"), ("store", 2, "field_count")}
