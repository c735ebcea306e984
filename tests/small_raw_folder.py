"""Build a synthetic raw folder with two GPS trips and three distinct stop events."""

from pathlib import Path

from tests.awkward_rows import DATED_HEADER
from tests.support import write_files, write_parquet
from tripyard import schemas

GPS_LINES = (
    "1/2/2024,17:00:00,18:00:00,10,9.01,38.75,9.1,38.8",
    "1/2/2024,12:00:00,13:00:00,10,9.02,38.75,9.1,38.8",
    "cut off",
)
EDGE_CASE_PATHS = (
    "_a.csv",
    ".a.csv",
    "_dir/a.csv",
    "trips 07:00.csv",
    "07:00/.sync/a.csv",
)
VEHICLE_RUN = {
    "operating_day": "2024-01-02",
    "line_id": 7,
    "trip_departure": 61200,
    "departure": 61260,
}


def make_raw_folder(folder: Path, gps_lines=GPS_LINES) -> str:
    stop_events = [
        VEHICLE_RUN | {"stop_id": stop, "passengers": 10.0} for stop in (1, 2, 3, 3)
    ]
    write_parquet(
        folder / "public_transport.parquet", schemas.PASSENGER_COUNTS, stop_events
    )
    return write_files(folder, {"gps/trips.csv": "\n".join([DATED_HEADER, *gps_lines])})
