"""Polygon shapefiles: a sharded writer and a Spark Python data source reader.

Writing: rows are hash-partitioned by shard and sorted, then each task streams
its shards' records into ``.shp``/``.shx``/``.dbf``/``.prj``/``.cpg`` files
under a temporary name and renames them when a shard is complete, so a retried
task never leaves half a file.  Headers that depend on the whole shard (file
length, bounding box, record count) are patched in place at the end; no task
holds a shard in memory.  Text column widths are measured by a Spark aggregate
beforehand, because the attribute table needs them in its header.

Reading: ``spark.read.format("shapefile")`` lists ``.shp`` files and splits
each into record ranges through its ``.shx`` index, one input partition per
range.  ``read_sets`` reads sets that a table holds as bytes.  Layouts follow
the published ESRI shapefile and dBase III formats.
"""

from __future__ import annotations

import contextlib
import glob
import io
import itertools
import os
import struct
import sys
import uuid

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geometry import (
    GRS80_A,
    GRS80_INV_F,
    LCC_FALSE_EASTING,
    LCC_FALSE_NORTHING,
    LCC_ORIGIN_LAT,
    LCC_ORIGIN_LON,
    LCC_PARALLEL_1,
    LCC_PARALLEL_2,
)
from .tables import GEOMETRY, read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POLYGON = 5
GEOGCS_NAD83 = ('GEOGCS["GCS_North_American_1983",DATUM["D_North_American_1983",'
                f'SPHEROID["GRS_1980",{GRS80_A},{GRS80_INV_F}]],PRIMEM["Greenwich",0.0],'
                'UNIT["Degree",0.0174532925199433]]')
PRJ = {
    "EPSG:3081": ('PROJCS["NAD_1983_Texas_Centric_Mapping_System_Lambert",' + GEOGCS_NAD83 +
                  ',PROJECTION["Lambert_Conformal_Conic"],'
                  f'PARAMETER["False_Easting",{LCC_FALSE_EASTING}],PARAMETER["False_Northing",{LCC_FALSE_NORTHING}],'
                  f'PARAMETER["Central_Meridian",{LCC_ORIGIN_LON}],PARAMETER["Standard_Parallel_1",{LCC_PARALLEL_1}],'
                  f'PARAMETER["Standard_Parallel_2",{LCC_PARALLEL_2}],'
                  f'PARAMETER["Latitude_Of_Origin",{LCC_ORIGIN_LAT}],UNIT["Meter",1.0]]'),
    "EPSG:4269": GEOGCS_NAD83,
    "EPSG:4326": ('GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
                  'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'),
}


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path for Python file access. Object stores and HDFS have no such path."""
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    if "://" in path:
        raise ValueError(f"shapefiles need a mounted folder that all executors share, not {path}")
    return path


def short_names(columns: list[str], width: int = 10) -> list[str]:
    """Column names cut to ``width`` characters and made unique with a numeric tail."""
    out, seen = [], set()
    for c in columns:
        name = c[:width]
        k = 1
        while name.upper() in seen:
            tail = str(k)
            name = c[: width - len(tail)] + tail
            k += 1
        seen.add(name.upper())
        out.append(name)
    return out


def _field_specs(schema: T.StructType, widths: dict[str, int]) -> list[tuple[str, str, int, int]]:
    """(source column, dBase type, width, decimals) for each attribute column."""
    specs = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, (T.LongType, T.IntegerType, T.ShortType)):
            specs.append((f.name, "N", 20, 0))
        elif isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)):
            specs.append((f.name, "N", 24, 8))
        elif isinstance(t, T.BooleanType):
            specs.append((f.name, "L", 1, 0))
        else:
            specs.append((f.name, "C", max(1, min(254, widths.get(f.name, 1))), 0))
    return specs


def _dbf_header(specs, names, n_records: int) -> bytes:
    rec_len = 1 + sum(w for _, _, w, _ in specs)
    head_len = 32 + 32 * len(specs) + 1
    h = struct.pack("<BBBBIHH20x", 3, 126, 1, 1, n_records, head_len, rec_len)
    for (_, typ, w, dec), name in zip(specs, names):
        h += struct.pack("<11sc4xBB14x", name.encode("ascii", "replace")[:10], typ.encode(), w, dec)
    return h + b"\r"


def _dbf_record(specs, row) -> bytes:
    out = [b" "]
    for col, typ, w, dec in specs:
        v = row[col]
        if v is None or (isinstance(v, float) and np.isnan(v)):
            cell = b" " * w if typ != "L" else b"?"
        elif typ == "N":
            s = f"{v:.{dec}f}" if dec else str(int(v))
            if dec and (len(s) > w or float(s) != float(v)):
                s = repr(float(v))  # the shortest text that reads back as the same number; never over 24 characters
            cell = s.encode().rjust(w)
        elif typ == "L":
            cell = b"T" if v else b"F"
        else:
            cell = str(v).encode("utf-8").ljust(w)
            if len(cell) > w:
                raise ValueError(f"column {col}: a text of {len(cell)} bytes does not fit the {w} of a dBase field")
        out.append(cell)
    return b"".join(out)


def _signed_area(ring: np.ndarray) -> float:
    x, y = ring[:, 0], ring[:, 1]
    return float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]) / 2)


def _shape_record(geometry) -> tuple[bytes, tuple | None]:
    """Record content of one polygon (all rings of all parts) and its box; null shape when empty."""
    parts = [] if geometry is None else [p for p in geometry if p is not None]
    rings = [r for part in parts for r in part if r is not None and len(r) > 0]
    if not rings:
        return struct.pack("<i", 0), None
    xy = []
    for part in parts:
        for k, r in enumerate(q for q in part if q is not None and len(q) > 0):
            ring = np.array([(p["x"], p["y"]) for p in r], dtype="<f8")
            # Outer rings run clockwise and holes counter-clockwise, as the format requires.
            clockwise = _signed_area(ring) < 0
            xy.append(ring if clockwise == (k == 0) else ring[::-1].copy())
    allp = np.concatenate(xy)
    box = (allp[:, 0].min(), allp[:, 1].min(), allp[:, 0].max(), allp[:, 1].max())
    starts, k = [], 0
    for r in xy:
        starts.append(k)
        k += len(r)
    body = struct.pack("<i4dii", POLYGON, *box, len(xy), len(allp))
    body += struct.pack(f"<{len(starts)}i", *starts) + allp.tobytes()
    return body, box


class _ShardWriter:
    def __init__(self, folder: str, shard: str, specs, names, crs: str | None):
        self.final = os.path.join(folder, shard)
        self.tmp = os.path.join(folder, f".{shard}.{uuid.uuid4().hex}")
        os.makedirs(self.tmp, exist_ok=True)
        base = os.path.join(self.tmp, os.path.basename(shard))
        self.base = base
        self.shp, self.shx, self.dbf = open(base + ".shp", "wb"), open(base + ".shx", "wb"), open(base + ".dbf", "wb")
        self.specs, self.names, self.crs = specs, names, crs
        self.n, self.box, self.offset = 0, None, 50
        self.shp.write(b"\0" * 100)
        self.shx.write(b"\0" * 100)
        self.dbf.write(_dbf_header(specs, names, 0))

    def add(self, row) -> None:
        body, box = _shape_record(row["geometry"])
        self.n += 1
        words = len(body) // 2
        self.shp.write(struct.pack(">ii", self.n, words) + body)
        self.shx.write(struct.pack(">ii", self.offset, words))
        self.offset += 4 + words
        if box is not None:
            self.box = box if self.box is None else (min(self.box[0], box[0]), min(self.box[1], box[1]),
                                                     max(self.box[2], box[2]), max(self.box[3], box[3]))
        self.dbf.write(_dbf_record(self.specs, row))

    def close(self) -> tuple[str, int, int]:
        box = self.box or (0.0, 0.0, 0.0, 0.0)
        for f, words in ((self.shp, self.offset), (self.shx, 50 + 4 * self.n)):
            f.seek(0)
            f.write(struct.pack(">i20xi", 9994, words) + struct.pack("<ii4d4d", 1000, POLYGON, *box, 0, 0, 0, 0))
            f.close()
        self.dbf.write(b"\x1a")
        self.dbf.seek(0)
        self.dbf.write(_dbf_header(self.specs, self.names, self.n))
        self.dbf.close()
        if self.crs in PRJ:
            with open(self.base + ".prj", "w") as f:
                f.write(PRJ[self.crs])
        with open(self.base + ".cpg", "w") as f:
            f.write("UTF-8")
        size = sum(os.path.getsize(p) for p in glob.glob(self.base + ".*"))
        os.makedirs(os.path.dirname(self.final) or ".", exist_ok=True)
        if os.path.isdir(self.final):
            # An earlier attempt of this task already published the shard: keep it, drop our own copy.
            for p in glob.glob(os.path.join(self.tmp, "*")):
                os.remove(p)
            os.rmdir(self.tmp)
        else:
            os.rename(self.tmp, self.final)
        return self.final, self.n, size


MANIFEST = T.StructType([T.StructField("shard", T.StringType()), T.StructField("path", T.StringType()),
                         T.StructField("features", T.LongType()), T.StructField("bytes", T.LongType())])


def export_shapefiles(layer: DataFrame, out: str, shard: str = "shard", crs: str | None = None) -> DataFrame:
    """Writes one shapefile set per shard value under ``out/<shard>/`` and returns a manifest.

    ``layer`` holds ``shard``, ``geometry`` and attribute columns; attribute
    names are cut to ten characters and made unique.  ``out`` must be a new or
    empty folder that every executor can write (a shared or mounted file
    system), as an older export would stay in place: a retried task keeps the
    shards that its first attempt completed.
    """
    out = local_path(out)
    if os.path.isdir(out) and os.listdir(out):
        raise FileExistsError(f"{out} already holds files; export to a new folder")
    attrs = [c for c in layer.columns if c not in (shard, "geometry")]
    text = [f.name for f in layer.schema.fields if f.name in attrs and isinstance(f.dataType, T.StringType)]
    widths: dict[str, int] = {}
    if text:
        row = layer.agg(*[F.max(F.octet_length(c)).alias(c) for c in text]).first()
        widths = {c: int(row[c] or 1) for c in text}
    schema = T.StructType([f for f in layer.schema.fields if f.name in attrs])
    specs = _field_specs(schema, widths)
    names = short_names(attrs)

    def write(batches):
        # Arrow batches as Python rows: nested rings of uneven length stay plain lists.
        current, w = None, None
        for batch in batches:
            for row in batch.to_pylist():
                key = str(row[shard])
                if key != current:
                    if w is not None:
                        yield _manifest(current, *w.close())
                    current, w = key, _ShardWriter(out, key, specs, names, crs)
                w.add(row)
        if w is not None:
            yield _manifest(current, *w.close())

    ordered = layer.repartition(shard).sortWithinPartitions(shard, *[c for c in ("fid",) if c in attrs])
    return ordered.mapInArrow(write, MANIFEST)


def _manifest(shard, path, n, size):
    import pyarrow as pa

    return pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "features": [n], "bytes": [size]},
                                      schema=pa.schema([("shard", pa.string()), ("path", pa.string()),
                                                        ("features", pa.int64()), ("bytes", pa.int64())]))


# --------------------------------------------------------------------------- reading


def _dbf_fields(file):
    """(records, header length, record length, [(name, type, width, decimals)]) of an open attribute table."""
    n, head_len, rec_len = struct.unpack("<IHH", file.read(32)[4:12])
    fields = []
    while (d := file.read(32)) and d[0] != 0x0D:
        fields.append((d[:11].split(b"\0")[0].decode("ascii", "replace"), chr(d[11]), d[16], d[17]))
    return n, head_len, rec_len, fields


def _spark_type(typ: str, dec: int) -> T.DataType:
    if typ in "NF":
        return T.DoubleType() if dec or typ == "F" else T.LongType()
    if typ == "L":
        return T.BooleanType()
    return T.StringType()


def _parse_cell(raw: bytes, typ: str, dec: int, encoding: str = "utf-8"):
    s = raw.decode(encoding, "replace").strip()
    if typ in "NF":
        if not s or set(s) <= {"*"}:
            return None
        return float(s) if (dec or typ == "F") else int(float(s))
    if typ == "L":
        return {"T": True, "Y": True, "F": False, "N": False}.get(s.upper()[:1])
    # dBase text has no null: a blank cell, which is how nulls are written, reads back as null.
    return s or None


def _inside(ring: np.ndarray, shell: np.ndarray) -> bool:
    """Whether a ring that does not cross the shell lies in it, by the middles of three of its edges: rings may touch."""
    x1, y1, x2, y2 = shell[:-1, 0], shell[:-1, 1], shell[1:, 0], shell[1:, 1]
    votes = 0
    for k in np.linspace(0, len(ring) - 2, 3).astype(int):
        x, y = (ring[k] + ring[k + 1]) / 2
        spans = (y1 > y) != (y2 > y)
        at = x1[spans] + (y - y1[spans]) * (x2[spans] - x1[spans]) / (y2[spans] - y1[spans])
        votes += int(np.count_nonzero(at > x) % 2)
    return votes >= 2


def _rings_to_parts(rings):
    """Clockwise rings start parts; others are holes of the smallest part around them, whatever the order of the rings.

    A ring in no part starts one of its own.
    """
    rings = [r for r in rings if len(r) > 1]
    areas = [_signed_area(r) for r in rings]
    shells = sorted((k for k, a in enumerate(areas) if a <= 0), key=lambda k: -areas[k])
    inner: dict[int, list[int]] = {k: [] for k in range(len(rings)) if areas[k] <= 0}
    for k, area in enumerate(areas):
        if area > 0:
            around = next((s for s in shells if -areas[s] >= area and _inside(rings[k], rings[s])), None)
            if around is None:
                inner[k] = []
            else:
                inner[around].append(k)
    return [[[{"x": float(x), "y": float(y)} for x, y in rings[k]] for k in (shell, *inner[shell])] for shell in sorted(inner)]


def _polygon(body: bytes):
    """The parts of one shape record; null for a null shape."""
    if len(body) < 44 or struct.unpack("<i", body[:4])[0] not in (5, 15, 25):
        return None
    n_parts, n_points = struct.unpack("<ii", body[36:44])
    starts = [*struct.unpack(f"<{n_parts}i", body[44:44 + 4 * n_parts]), n_points]
    points = np.frombuffer(body, dtype="<f8", count=2 * n_points, offset=44 + 4 * n_parts).reshape(-1, 2)
    return _rings_to_parts([points[a:b] for a, b in zip(starts, starts[1:])])


def _attributes(raw: bytes, fields, encoding: str = "utf-8") -> dict:
    values, at = {}, 1
    for name, typ, width, dec in fields:
        values[name] = _parse_cell(raw[at:at + width], typ, dec, encoding)
        at += width
    return values


def _crs_of(text: str | None) -> str | None:
    """The coordinate system that a projection file describes; null without a file."""
    if not text:
        return None
    if "Lambert" in text:
        return "EPSG:3081"
    return "EPSG:4326" if "WGS_1984" in text else "EPSG:4269"


def _text_of(path: str) -> str | None:
    if not os.path.exists(path):
        return None
    with open(path) as f:
        return f.read()


def _encoding(code_page: bytes | None) -> str:
    """How text is written, from the contents of a code page file; ISO-8859-1 without one."""
    return "utf-8" if b"UTF-8" in (code_page or b"").upper().replace(b"UTF8", b"UTF-8") else "iso-8859-1"


def _encoding_of(stem: str) -> str:
    for suffix in (".cpg", ".CPG"):
        if os.path.exists(stem + suffix):
            with open(stem + suffix, "rb") as f:
                return _encoding(f.read())
    return _encoding(None)


SHAPES = T.StructType([
    T.StructField("set_id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("record", T.LongType()),
    T.StructField("crs", T.StringType()), T.StructField("geometry", GEOMETRY),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType()))])


def read_sets(sets: DataFrame, shapes_per_batch: int = 1000) -> DataFrame:
    """All shapes of shapefile sets held as bytes (set_id, name, shp, shx, dbf, prj, cpg), one row each.

    Sets differ in their columns, so attributes are a map from column name to text. Null shapes have a null geometry;
    sets without an attribute table have null attributes, those without a projection file a null crs. Deleted records
    are left out.
    """
    def shapes(row):
        index = np.frombuffer(row["shx"] or b"", dtype=">i4")[25:].reshape(-1, 2)
        dbf = row["dbf"]
        n, head_len, rec_len, fields = _dbf_fields(io.BytesIO(dbf)) if dbf else (0, 0, 0, [])
        encoding = _encoding(row["cpg"])
        crs = _crs_of((row["prj"] or b"").decode("ascii", "replace"))
        for record, (offset, words) in enumerate(index.tolist()):
            attributes = None
            if record < n:
                raw = dbf[head_len + record * rec_len:head_len + (record + 1) * rec_len]
                if raw[:1] == b"*":
                    continue
                attributes = [(k, None if v is None else str(v)) for k, v in _attributes(raw, fields, encoding).items()]
            body = row["shp"][offset * 2 + 8:offset * 2 + 8 + words * 2]
            yield {"set_id": row["set_id"], "name": row["name"], "record": record, "crs": crs,
                   "geometry": _polygon(body), "attributes": attributes}

    def read(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(SHAPES)
        rows = (shape for batch in batches for k in range(batch.num_rows)
                for shape in shapes(batch.slice(k, 1).to_pylist()[0]))
        while some := list(itertools.islice(rows, shapes_per_batch)):
            yield pa.RecordBatch.from_pylist(some, schema=schema)

    return sets.select("set_id", "name", "shp", "shx", "dbf", "prj", "cpg").mapInArrow(read, SHAPES)


def read_attributes(sets: DataFrame, rows_per_batch: int = 10_000) -> DataFrame:
    """(set_id, record, attributes) of every attribute row of shapefile sets held as bytes, as written.

    ``record`` is the row's number in its table, from 1; rows marked deleted are left out. ``attributes`` maps field
    names in lower case to text without the blanks around it; of fields with one name the first counts.
    """
    def rows(row):
        dbf = row["dbf"]
        n, head_len, rec_len, fields = _dbf_fields(io.BytesIO(dbf)) if dbf else (0, 0, 0, [])
        encoding = _encoding(row["cpg"])
        for record in range(n):
            raw = dbf[head_len + record * rec_len:head_len + (record + 1) * rec_len]
            if not raw or raw[:1] == b"*":
                continue
            values, at = {}, 1
            for name, _, width, _ in fields:
                values.setdefault(name.lower(), raw[at:at + width].decode(encoding, "replace").strip(" \0"))
                at += width
            yield {"set_id": row["set_id"], "record": record + 1, "attributes": list(values.items())}

    def read(batches):
        import pyarrow as pa

        schema = pa.schema([("set_id", pa.int64()), ("record", pa.int32()), ("attributes", pa.map_(pa.string(), pa.string()))])
        found = (r for batch in batches for k in range(batch.num_rows) for r in rows(batch.slice(k, 1).to_pylist()[0]))
        while some := list(itertools.islice(found, rows_per_batch)):
            yield pa.RecordBatch.from_pylist(some, schema=schema)

    return sets.select("set_id", "dbf", "cpg").mapInArrow(read, "set_id long, record int, attributes map<string,string>")


try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
except ImportError:
    DataSource = None


if DataSource is not None:
    class _Range(InputPartition):
        def __init__(self, stem: str, start: int, stop: int):
            self.stem, self.start, self.stop = stem, start, stop

    class ShapefileDataSource(DataSource):
        """``spark.read.format("shapefile").option("records_per_split", N).load(folder)``.

        Columns: source (file stem), record (record number from 0), crs,
        geometry, then the attribute columns of the first file's table; read
        files of one layout together.
        """

        @classmethod
        def name(cls):
            return "shapefile"

        def _stems(self):
            path = local_path(self.options.get("path"))
            files = []
            for match in sorted(glob.glob(path)):
                files += sorted(glob.glob(os.path.join(match, "**", "*.shp"), recursive=True)) \
                    if os.path.isdir(match) else [match]
            return [f[:-4] for f in files if f.lower().endswith(".shp")]

        def schema(self):
            fields = [T.StructField("source", T.StringType()), T.StructField("record", T.LongType()),
                      T.StructField("crs", T.StringType()),
                      T.StructField("geometry", T.ArrayType(T.ArrayType(T.ArrayType(T.StructType([
                          T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])))))]
            stems = self._stems()
            if stems and os.path.exists(stems[0] + ".dbf"):
                with open(stems[0] + ".dbf", "rb") as f:
                    _, _, _, dbf = _dbf_fields(f)
                fields += [T.StructField(n, _spark_type(t, d)) for n, t, _, d in dbf]
            return T.StructType(fields)

        def reader(self, schema):
            return _ShapefileReader(self._stems(), int(self.options.get("records_per_split", "10000")), schema)

    class _ShapefileReader(DataSourceReader):
        def __init__(self, stems, per_split, schema):
            self.stems, self.per_split, self.schema = stems, per_split, schema

        def partitions(self):
            parts = []
            for stem in self.stems:
                n = max(0, (os.path.getsize(stem + ".shx") - 100) // 8)
                for start in range(0, max(n, 1), self.per_split):
                    parts.append(_Range(stem, start, min(n, start + self.per_split)))
            return parts

        def read(self, partition):
            stem = partition.stem
            crs = _crs_of(_text_of(stem + ".prj"))
            names = [f.name for f in self.schema.fields[4:]]
            with open(stem + ".shx", "rb") as shx:
                shx.seek(100 + 8 * partition.start)
                index = [struct.unpack(">ii", shx.read(8)) for _ in range(partition.stop - partition.start)]
            with contextlib.ExitStack() as files:
                shp = files.enter_context(open(stem + ".shp", "rb"))
                dbf = files.enter_context(open(stem + ".dbf", "rb")) if os.path.exists(stem + ".dbf") else None
                n, head_len, rec_len, fields = _dbf_fields(dbf) if dbf else (0, 0, 0, [])
                encoding = _encoding_of(stem)
                for record, (offset, words) in enumerate(index, partition.start):
                    attributes = {}
                    if record < n:
                        dbf.seek(head_len + record * rec_len)
                        raw = dbf.read(rec_len)
                        if raw[:1] == b"*":
                            continue
                        attributes = _attributes(raw, fields, encoding)
                    shp.seek(offset * 2 + 8)
                    yield (os.path.basename(stem), record, crs, _polygon(shp.read(words * 2)),
                           *[attributes.get(c) for c in names])


def register_shapefile_source(spark) -> None:
    """Makes ``spark.read.format("shapefile")`` available in this session."""
    if DataSource is None:
        raise RuntimeError("this Spark version has no Python data source API")
    spark.dataSource.register(ShapefileDataSource)


def read_layers(spark, path: str, records_per_split: int = 10000) -> DataFrame:
    """Polygon shapefiles at ``path`` (a folder or a glob) as one layer table.

    Columns are source, record, crs, geometry and the attribute columns.
    """
    register_shapefile_source(spark)
    return spark.read.format("shapefile").option("records_per_split", str(records_per_split)).load(path)


def shapefile_ingest(spark, root: str) -> DataFrame:
    """Every shape of the collected shapefile sets as one layer table."""
    return read_sets(read_table(spark, root, "shapefile_sets"))
