"""Hand-written test data for a small fictional country: one charger and one vehicle workbook."""

from datetime import date

from tests.support import Grid, sheet

CHARGER_PATH = "rel-b/evci9001_2023-07.ods"
VEHICLE_PATH = "rel-v/veh0142.ods"
CODE = "Local authority / region code"
NAME = "Local authority / region name"

LOOKUP = [
    ("UK", "United Kingdom", None, None),
    ("NOR", "Northland", "United Kingdom", "UK"),
    ("ISL", "Isles", "United Kingdom", "UK"),
    ("SHR", "Ashshire", "Northland", "NOR"),
    ("POR", "Portsmouth", "Northland", "NOR"),
    ("ASH", "Ashby", "Ashshire", "SHR"),
    ("BRK", "Brook", "Ashshire", "SHR"),
]


def charger_sheets() -> dict[str, Grid]:
    year_end_rows = "\n".join(
        f"{year},Year end,1,1,1,1,4" for year in range(2014, 2021)
    )
    rural_urban_sheet = sheet(
        4,
        """
        Rural urban classification [Note 1],,Jan-24 [Note 2]
        Total charging devices in rural areas,20,25
        Total charging devices in urban areas,78,75
        Unknown classification [Note 3],2,[x]
        Total,100,100
        """,
    )
    rural_urban_sheet[3][1] = date(2023, 10, 15)
    return {
        "1a": sheet(
            3,
            f"""
            {CODE},{NAME},Apr-23,Jul-23 [Note 2]
            UK,United Kingdom,100,130
            NOR,Northland,90,118
            ISL,Isles [Note 3],10,12
            SHR,Ashshire,50,70
            POR,Portsmouth,40,48
            ASH,Ashby,[x],30
            BRK,Brook,[x],40
            """,
        ),
        "1b": sheet(
            3,
            f"""
            {CODE},{NAME},Apr-23 (25kW+),July-23 (25kW+) [Note 4]
            UK,United Kingdom,20,26
            NOR,Northland,18,23
            SHR,Ashshire,11,14
            POR,Portsmouth,70,9
            ASH,Ashby,[x],6
            BRK,Brook,[x],8
            """,
        ),
        "2a": sheet(3, f"{CODE} [Note 5],{NAME},Apr-23\nPOR,Portsmouth,19.125"),
        "2b": sheet(3, f"{CODE},{NAME},Apr-23\nPOR,Portsmouth,1.015"),
        "4": sheet(
            4,
            f"""
            Year [Note 1],Month,Band 1,Band 2,Band 3,Band 4,Total
            {year_end_rows}
            2023,October [Note 2],1,9,4,2,16
            2024,January,[x],6,3,1,10
            2024,April,0,0,0,0,0
            """,
        ),
        "5": sheet(4, "Year,Month,A,B,C,D,Total\n2024,January [Note 1],30,50,15,5,999"),
        "6a": rural_urban_sheet,
    }


def vehicle_sheets() -> dict[str, Grid]:
    rows = """
        Units,BodyType,Fuel,Keepership,ONS Sort,ONS Code,ONS Geography,2023 Q2,2019 Q4,2019 Q3
        Number,Cars,BATTERY ELECTRIC,PRIVATE,3,POR,Portsmouth,400,40,30
        Number,Vans,Battery electric,COMPANY,3,POR,Portsmouth,80,[c],5
        Number,Total,BATTERY ELECTRIC,PRIVATE,3,POR,Portsmouth,999,999,999
        Number,Cars,Total,PRIVATE,3,POR,Portsmouth,999,999,999
        Number,Cars,BATTERY ELECTRIC,Total,3,POR,Portsmouth,999,999,999
        Number,Cars,BATTERY ELECTRIC,PRIVATE,9,[z],Unknown,999,999,999
        Number,Cars,,PRIVATE,3,POR,Portsmouth,999,999,999
        Number,Cars,PLUG-IN HYBRID,PRIVATE,1,NOR,Northland,25,[c],1
        Number,,BATTERY ELECTRIC,PRIVATE,2,ISL,Isles,36,3,2
        """
    return {"VEH0142": sheet(5, rows)}


def make_landing_page(*paths: str) -> str:
    anchors = [
        f'<a href="https://files.example/media/{path}">Data</a>' for path in paths
    ]
    return '<a name="top">Top</a><a href="/about">About</a>' + "".join(anchors)
