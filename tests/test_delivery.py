"""Tests for exporting to a database, using embedded Derby."""

import random
import re
import shutil
import subprocess
import sys
import uuid
from pathlib import Path
from zipfile import ZipFile

import pytest

SELLERS = [(1, "a", "SÃO FÉLIX ", "😀😀"), (2**40, "b", None, "")]

STUB_DRIVER = """
import java.sql.*;
import java.util.Properties;

public class Stub implements Driver {
    public Connection connect(String url, Properties given) throws SQLException {
        if (acceptsURL(url)) throw new SQLException("the stub was reached");
        return null;
    }
    public boolean acceptsURL(String url) { return url.startsWith("jdbc:stub:"); }
    public DriverPropertyInfo[] getPropertyInfo(String url, Properties given) { return null; }
    public int getMajorVersion() { return 1; }
    public int getMinorVersion() { return 0; }
    public boolean jdbcCompliant() { return false; }
    public java.util.logging.Logger getParentLogger() { return null; }
}
"""
CONNECT_TO_STUB = """
import sys
from salesmart.session import build_session
from salesmart.sources.database import Database

spark = build_session({"spark.master": "local[1]", "spark.jars": sys.argv[1]})
Database("jdbc:stub:sales", {"driver": "Stub"}).execute(spark)
"""


@pytest.mark.skipif(not shutil.which("javac"), reason="needs a Java compiler")
def test_jdbc_driver_is_loaded_from_spark_jars(tmp_path):
    (tmp_path / "Stub.java").write_text(STUB_DRIVER)
    subprocess.run(["javac", "Stub.java"], cwd=tmp_path, check=True)
    with ZipFile(tmp_path / "stub.jar", "w") as jar:
        jar.write(tmp_path / "Stub.class", "Stub.class")
    command = [sys.executable, "-c", CONNECT_TO_STUB, tmp_path / "stub.jar"]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, timeout=120
    )
    assert b"the stub was reached" in result.stderr
