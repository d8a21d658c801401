from tidewater.plans.towns import parse_sectioned_list

BOM = "﻿"


def test_sectioned_list(spark):
    lines = [
        (1, 1, "Stray"),
        (1, 2, "Northland[edit]"),
        (1, 3, "Alder (Alder College)[1]"),
        (1, 4, ""),
        (1, 5, "Birch Falls"),
        (1, 6, "Emptyland[edit]"),
        (1, 7, "Southland[edit]"),
        (1, 8, "Alder (A) (B)"),
        (1, 9, "Alder (A) (B)"),
        (1, 10, "Town[7]"),
        (2, 1, "Only (X)"),
    ]
    df = spark.createDataFrame(lines, "list_id long, line_no int, line string")
    got = sorted(tuple(r) for r in parse_sectioned_list(df).collect())
    assert got == [
        (1, 1, None, "Stray"),
        (1, 3, "Northland", "Alder"),
        (1, 5, "Northland", "Birch Falls"),
        (1, 8, "Southland", "Alder"),
        (1, 9, "Southland", "Alder"),
        (1, 10, "Southland", "Town[7]"),
        (2, 1, None, "Only"),
    ]
    untrimmed = {r.line_no: r.region_name for r in parse_sectioned_list(df, trim=False).collect() if r.list_id == 1}
    assert untrimmed[3] == "Alder "


def _export(spark):
    text = [
        BOM + '"";"";"Perioden";"2010 voor revisie";"2010 na revisie";"2011 1e kwartaal";"2011";"2012*"\r',
        '"";"";"Perioden";"2010 voor revisie";"2010 na revisie";"2011 1e kwartaal";"2011";"2012*"\r',
        '"Fleet";"Boats";"x 1 000";"10";"11";"3";"12";"13"\r',
        '"Fleet";"Idle";"%";"1.5";"1.6";"1.7";".";"1.9"\r',
        "",
    ]
    rows = [(7, "A", "t", i + 1, line) for i, line in enumerate(text)]
    return spark.createDataFrame(rows, "export_id long, area_code string, topic string, line_no int, line string")
