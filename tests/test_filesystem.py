import pytest

from sunledger.sources.filesystem import Location


def test_children_of_missing_empty_and_populated_directories(spark, tmp_path):
    assert (
        Location(spark, str(tmp_path / "missing")).children()
        == Location(spark, str(tmp_path)).children()
        == []
    )
    names = ["_log", "a, b", "new\nline", "z%20"]
    for name in names:
        (tmp_path / name).touch()
    assert Location(spark, str(tmp_path)).children() == names


def test_publish_rejects_existing_file_or_directory(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    Location(spark, str(tmp_path / "file")).publish("first")
    for name in ("file", "folder"):
        with pytest.raises(FileExistsError):
            Location(spark, str(tmp_path / name)).publish("second")
    assert Location(spark, str(tmp_path / "file")).read() == b"first"
    assert Location(spark, str(tmp_path)).children() == ["file", "folder"]
