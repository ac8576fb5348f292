"""CSV reading of mixed layouts, mapped-file writing and the bundle report, by round trip."""

import os

from stockflow.plans import orders, reports

MEESHO = '"Sub Order No","SKU","Quantity","Product Name"'
AMAZON = "Date,FNSKU,MSKU,Quantity,Event Type,Disposition"


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_combo_report_round_trip(spark, data_dir):
    back = {r.combo_sku: (r.components, r.component_count)
            for r in reports.export_report_csv(spark, f"{data_dir}/odd").collect()}
    combos = orders.build_combo_map(spark, f"{data_dir}/odd").collect()
    assert back == {r.combo_sku: ("; ".join(r.components), str(r.component_count)) for r in combos}
