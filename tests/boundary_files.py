"""Builders for small synthetic boundary files. Units default to ID 007 and zero population."""

import json
import sqlite3
import struct
from contextlib import closing
from itertools import accumulate

DEGREE_PRJ = (
    'GEOGCS["GCS_WGS_1984",DATUM["D",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    'UNIT["Degree",0.0174532925199433]]'
)
LOCAL_PRJ = f'PROJCS["Local",{DEGREE_PRJ},PROJECTION["Plate_Carree"],UNIT["Meter",1.0]]'
UTM_PRJ = (
    f'PROJCS["WGS_1984_UTM_Zone_31N",{DEGREE_PRJ},PROJECTION["Transverse_Mercator"],'
    'PARAMETER["False_Easting",500000.0],PARAMETER["Central_Meridian",3.0],'
    'PARAMETER["Scale_Factor",0.9996],UNIT["Meter",1.0]]'
)


def make_geojson(*geometries, crs=None, **properties):
    properties = properties or {
        "grid_id": "007",
        "population": 0,
        "median_income": None,
    }
    features = [
        {"geometry": g, "type": "Feature", "properties": properties} for g in geometries
    ]
    crs_member = {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
    return json.dumps(
        {"features": features, "type": "FeatureCollection", **crs_member}, indent=1
    )


def make_wkb(rings, byte_order="<", z_values=()):
    header = struct.pack(
        f"{byte_order}BII", byte_order == "<", 1003 if z_values else 3, len(rings)
    )
    ring_coords = [[value for v in ring for value in (*v, *z_values)] for ring in rings]
    return header + b"".join(
        struct.pack(f"{byte_order}I{len(coords)}d", len(ring), *coords)
        for ring, coords in zip(rings, ring_coords, strict=True)
    )


def make_geopackage(blobs, srs=("EPSG", 4326, DEGREE_PRJ), income_col="median_income"):
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript(f"""CREATE TABLE gpkg_contents (table_name, data_type);
            INSERT INTO gpkg_contents VALUES ('pictures', 'tiles'), ('a "b"', 'features');
            CREATE TABLE gpkg_geometry_columns (table_name, column_name, srs_id);
            INSERT INTO gpkg_geometry_columns VALUES ('a "b"', 'outline', 1);
            CREATE TABLE gpkg_spatial_ref_sys
                (srs_id, organization, organization_coordsys_id, definition);
            CREATE TABLE [a "b"] (id INTEGER PRIMARY KEY, outline, grid_id, population, {income_col});
            """)
        conn.execute("INSERT INTO gpkg_spatial_ref_sys VALUES (1, ?, ?, ?)", srs)
        rows = [
            (10 * i, blob and b"GP\0\3" + bytes(36) + blob)
            for i, blob in enumerate(blobs)
        ]
        conn.executemany(
            """INSERT INTO [a "b"] VALUES (?, ?, '007', 0, NULL)""", rows[::-1]
        )
        conn.commit()
        return conn.serialize()


def make_shp(*ring_lists):
    body = b""
    for record_number, rings in enumerate(ring_lists, 1):
        coords = [value for ring in rings for vertex in ring for value in vertex]
        *starts, num_points = accumulate(map(len, rings), initial=0)
        fmt = f"<i32xii{len(rings)}i{len(coords)}d"
        record = (
            struct.pack(fmt, 5, len(rings), num_points, *starts, *coords)
            if rings
            else bytes(4)
        )
        body += struct.pack(">ii", record_number, len(record) // 2) + record
    return struct.pack(">i20xi72x", 9994, 50 + len(body) // 2) + body


def make_dbf(num_records, record_template=None):
    names = (b"grid_id", b"population", b"median_inc")
    fields = b"".join(struct.pack("<11sc4xB15x", name, b"C", 6) for name in names)
    records = b" 007        0******" * num_records
    if record_template:
        records = b"".join(record_template % i for i in range(num_records))
    return struct.pack("<4xIHH20x", num_records, 129, 19) + fields + b"\r" + records


def make_shx(shp_bytes):
    """Build the .shx index for the given .shp file contents."""
    entries, offset = b"", 100
    while offset < len(shp_bytes):
        (num_words,) = struct.unpack_from(">i", shp_bytes, offset + 4)
        entries = entries + struct.pack(">ii", offset // 2, num_words)
        offset = offset + 8 + 2 * num_words
    return struct.pack(">i20xi72x", 9994, 50 + len(entries) // 2) + entries
