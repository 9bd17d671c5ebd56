"""Zip members against the files they were made from."""

import zipfile

from paddock.sources import archive


def test_members_land_unchanged_in_a_task_each(spark, tmp_path):
    # made up for the test: ten datasets, an empty file, odd bytes and a folder
    files = {f"set{i}.csv": b"a,b\n" * i * 1000 for i in range(8)} | {"odd.csv": b"\xff\x00\r\n\xe9", "in a folder/races.csv": b"1\n2"}
    (tmp_path / "zips").mkdir()
    for name in ("monday", "tuesday"):
        with zipfile.ZipFile(tmp_path / "zips" / f"{name}.zip", "w", zipfile.ZIP_DEFLATED) as z:
            z.mkdir("in a folder")
            for member, content in files.items():
                z.writestr(member, content)
    landed = archive.archive_to_landing(spark, str(tmp_path / "zips"), str(tmp_path / "landing"))
    assert landed.rdd.getNumPartitions() == 20
    assert set(landed.rdd.mapPartitions(lambda rows: [len(list(rows))]).collect()) == {1}
    rows = landed.collect()
    assert len(rows) == 20
    for name in ("monday", "tuesday"):
        for member, content in files.items():
            dataset = member.split("/")[-1].removesuffix(".csv")
            target = tmp_path / "landing" / dataset / f"{name}__{dataset}.csv"
            assert target.read_bytes() == content
            row = next(r for r in rows if r.file_name == str(target))
            assert (row.dataset, row.bytes, row.lines) == (dataset, len(content), content.count(b"\n"))
    assert len(list((tmp_path / "landing").rglob("*.csv"))) == 20


def test_no_archives(spark, tmp_path):
    (tmp_path / "zips").mkdir()
    assert archive.archive_to_landing(spark, str(tmp_path / "zips"), str(tmp_path / "landing")).count() == 0


def test_very_many_members_share_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "MOST_TASKS", 3)
    (tmp_path / "zips").mkdir()
    with zipfile.ZipFile(tmp_path / "zips" / "monday.zip", "w") as z:
        for i in range(10):
            z.writestr(f"set{i}.csv", f"a\n{i}\n")
    landed = archive.archive_to_landing(spark, str(tmp_path / "zips"), str(tmp_path / "landing"))
    assert landed.rdd.getNumPartitions() == 3 and landed.count() == 10
    for i in range(10):
        assert (tmp_path / "landing" / f"set{i}" / f"monday__set{i}.csv").read_text() == f"a\n{i}\n"


def test_every_archive_is_listed_once(spark, tmp_path, monkeypatch):
    (tmp_path / "zips").mkdir()
    for name in ("monday", "tuesday"):
        with zipfile.ZipFile(tmp_path / "zips" / f"{name}.zip", "w") as z:
            z.writestr("results.csv", "a\n1\n")
    notes, members = str(tmp_path / "listed"), archive._members

    def noted(batches):
        for batch in batches:
            with open(notes, "a") as file:
                file.writelines(f"{path}\n" for path in batch.column(0).to_pylist())
            yield from members([batch])

    monkeypatch.setattr(archive, "_members", noted)
    assert archive.archive_to_landing(spark, str(tmp_path / "zips"), str(tmp_path / "landing")).count() == 2
    assert len((tmp_path / "listed").read_text().splitlines()) == 2
