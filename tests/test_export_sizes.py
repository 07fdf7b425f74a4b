"""Tests that compressed exports match uncompressed ones in content at a fraction of the size."""

import gzip
from unittest.mock import patch

import pytest
from costline.queries import burn
from costline.schemas import ALERT_LOG_SCHEMA
from costline.session import spreading_scans
from tests.builders import reports


def run_query_to_dir(output_dir, query, spark, data_dir):
    with patch.object(burn, "run_folder", return_value=str(output_dir)):
        return query(spark, str(data_dir))


def read_part_bytes(directory):
    return b"".join(part.read_bytes() for part in sorted(directory.glob("part-*")))


def assert_gzip_matches_plain(gzip_dir, plain_dir):
    assert len(read_part_bytes(gzip_dir)) < len(read_part_bytes(plain_dir)) / 3
    assert gzip.decompress(read_part_bytes(gzip_dir)) == read_part_bytes(plain_dir)


@pytest.mark.parametrize(
    "own, meanwhile", [(None, "5000"), ("3", "5000"), ("9000", "9000")]
)
def test_spreading_scans_restores_session_config_on_error(spark, own, meanwhile):
    session = spark.newSession()
    config_key = "spark.sql.files.minPartitionNum"
    if own:
        session.conf.set(config_key, own)
    with pytest.raises(OSError), spreading_scans(session, 5000):
        assert session.conf.get(config_key) == meanwhile
        raise OSError
    assert session.conf.get(config_key, None) == own
