"""Where written tables go when no shared folder is configured."""

from types import SimpleNamespace

import pytest

from cargostat.sources.sinks import shared_root


def session(master: str, **conf):
    """Only what the lookup of the folder reads from a session."""
    return SimpleNamespace(sparkContext=SimpleNamespace(master=master, getConf=lambda: conf),
                           conf={"spark.sql.warehouse.dir": "/warehouse/"})


def test_a_cluster_must_name_its_shared_folder():
    assert shared_root(session("spark://host:7077", **{"spark.checkpoint.dir": "hdfs:///shared/"})) == "hdfs:///shared"
    assert shared_root(session("local[4]")) == "/warehouse"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session("spark://host:7077"))
