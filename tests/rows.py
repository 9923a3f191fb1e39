"""Small raw catalogue tables built in tests. All values are made up for the tests."""

import datetime as dt

RAW_SCHEMA = (
    "id bigint, name string, productionPlace string, description string, partsCount int, regNumber bigint, "
    "invNumber string, gikNumber string, type string, statusId int, "
    "museum struct<name:string,code:string>, typology struct<name:string,code:string,obsolete:boolean>, "
    "periodStr string, startDate date, finishDate date, precision string, dimStr string, "
    "dimUnit struct<name:string>, width double, length double, height double, weight double, weightUnit string, "
    "authors array<string>, technologies array<string>, findPlace string, mainWords string, provenance string, "
    "extUrl string, fund string, modifiedAt timestamp"
)


def raw_row(id, name, museum=("Музей", "M1"), typology=("Живопись", "T1", False), period="XIX в.",
            unit=("см",), authors=("Автор",), start=dt.date(1500, 1, 1)):
    return (
        id, name, "Город", "описание", 1, id + 1000, f"ИНВ-{id}", f"КП-{id}", "основной", 1,
        museum, typology, period, start, dt.date(1600, 12, 31), "YEAR", "10x20", unit,
        10.0, 20.0, None, 0.0, "г", list(authors) if authors is not None else None, [],
        None, "слово", "дар", f"https://example.org/{id}", "Фонд 1",
        dt.datetime(2024, 1, 2, 3, 4, 5),
    )


# Names and whether the curation keeps them. Zs spaces alone are blank; tab,
# newline and the zero-width space are not space separators and are kept.
NAME_CASES = [
    (None, False),
    ("", False),
    ("   ", False),
    ("\xa0", False),
    ("\u3000", False),
    ("\u2003 ", False),
    ("\t", True),
    ("\n", True),
    ("\u200b", True),
    (" a ", True),
    ("Ж", True),
    ("\xa0Икона\xa0", True),
]


def raw_table(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
