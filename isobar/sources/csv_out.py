"""A single headed CSV file written from a distributed DataFrame.

Rows are written in parallel as header-less part files, then joined behind a
header line into the one target file through the Hadoop FileSystem API. Only
the bytes of the part files move, JVM-side; no row passes through Python.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from isobar.functions.numeric import plain_decimal_text

# CSV dialect of the exported tables: comma separated, \n line ends, fields
# holding a comma, quote or line break quoted with doubled inner quotes, null
# and empty both written as an empty field, values written exactly.
CSV_WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
}


def _as_text(df: DataFrame) -> DataFrame:
    """Every column as text; doubles as plain decimals that read back exactly."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(plain_decimal_text(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def _quote_header(name: str) -> str:
    if any(ch in name for ch in ',"\n\r'):
        return '"' + name.replace('"', '""') + '"'
    return name


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write df to exactly one headed CSV file at ``path``, overwriting that file.

    Part files are written by the executors in parallel into a fresh sibling
    folder made by this call; their bytes are then streamed behind the header
    into the target by the JVM, and the sibling folder is removed again.
    """
    spark = df.sparkSession
    parts_dir = f"{path}.parts-{uuid.uuid4().hex}"
    _as_text(df).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(parts_dir)

    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path
    target = hpath(path)
    fs = target.getFileSystem(conf)
    parts = sorted((st.getPath() for st in fs.globStatus(hpath(parts_dir + "/part-*"))), key=lambda p: p.getName())
    header = ",".join(_quote_header(c) for c in df.columns) + "\n"
    out = fs.create(target, True)
    try:
        out.write(bytearray(header.encode("utf-8")))
        for part in parts:
            stream = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
            finally:
                stream.close()
    finally:
        out.close()
    fs.delete(hpath(parts_dir), True)
    return path


def read_single_csv(spark, path: str, schema) -> DataFrame:
    """Read a headed CSV file written by :func:`write_single_csv` with a declared schema."""
    return spark.read.options(header="true", quote='"', escape='"', nullValue="").schema(schema).csv(path)
