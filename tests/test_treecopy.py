import hashlib
import os

import pytest
from quarry.operators import treecopy as cp

FILES = {
    "a/b/x.txt": b"hello",
    "a/_SUCCESS": b"",
    "a/.hidden": b"h",
    "c d/e+f/ñandú.gz": bytes(range(256)) * 40,
    "logs/2026-03-01/app.log": b"line\n",
    "logs/2026-03-01/keep.txt": b"k",
}
EMPTY_DIRS = ["empty", "a/b/deeper"]


def _tree(root):
    for rel, data in FILES.items():
        p = root / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(data)
    for d in EMPTY_DIRS:
        (root / d).mkdir(parents=True, exist_ok=True)
    return str(root)


@pytest.mark.parametrize("tasks", [1, 3])
def test_copy_is_byte_exact(spark, tmp_path, tasks):
    src = _tree(tmp_path / "src")
    dst = tmp_path / "dst"
    status = cp.copy_tree(spark, src, str(dst), str(tmp_path / "work"), max_tasks=tasks).collect()
    assert {r.rel_path: (r.size, r.md5, r.status) for r in status} == {
        rel: (len(d), hashlib.md5(d).hexdigest(), "copied") for rel, d in FILES.items()
    }
    for rel, data in FILES.items():
        assert (dst / rel).read_bytes() == data
    for d in EMPTY_DIRS:
        assert (dst / d).is_dir()
    assert (tmp_path / "src" / "a" / "b" / "x.txt").read_bytes() == b"hello"


def test_failures_are_recorded_then_raised(spark, tmp_path):
    src = _tree(tmp_path / "src")
    dst = tmp_path / "dst"
    (dst / "logs/2026-03-01/app.log/blocker").mkdir(parents=True)
    with pytest.raises(cp.CopyFailedError) as err:
        cp.copy_tree(spark, src, str(dst), str(tmp_path / "w1"), max_tasks=2)
    saved = spark.read.parquet(err.value.status_path)
    counts = {r.status: r.files for r in cp.status_counts(saved).collect()}
    assert counts == {"copied": len(FILES) - 1, "failed": 1}
    assert (dst / "logs/2026-03-01/keep.txt").read_bytes() == b"k"
    ok = cp.copy_tree(spark, src, str(tmp_path / "dst2"), str(tmp_path / "w2"), ignore_errors=True)
    assert ok.where("status = 'failed'").count() == 0


def test_rejects_bad_arguments(spark, tmp_path):
    src = _tree(tmp_path / "src")
    with pytest.raises(ValueError):
        cp.copy_tree(spark, src, str(tmp_path / "dst"), str(tmp_path / "w"), max_tasks=0)
    with pytest.raises(ValueError):
        cp.copy_tree(spark, src, src + "/inner", str(tmp_path / "w"))


def test_rejects_other_spellings_of_a_target_inside(spark, tmp_path):
    src = _tree(tmp_path / "src")
    for target in (f"file:{src}/inner", f"{tmp_path}/other/../src/inner", f"file://{src}"):
        with pytest.raises(ValueError):
            cp.copy_tree(spark, src, target, str(tmp_path / "w"))


def test_copy_that_breaks_off_leaves_the_target_alone(tmp_path):
    class Breaking:
        """A source whose connection is lost after the first bytes."""

        def open_input_stream(self, path, compression):
            return self

        def __enter__(self):
            self.reads = iter([b"half"])
            return self

        def __exit__(self, *error):
            return None

        def read(self, size):
            try:
                return next(self.reads)
            except StopIteration:
                raise OSError("connection lost") from None

    local, _ = cp.filesystem(str(tmp_path))
    (tmp_path / "kept").write_bytes(b"old")
    for name in ("kept", "new"):
        with pytest.raises(OSError, match="connection lost"):
            cp.copy_file(Breaking(), "x", local, str(tmp_path / name))
    assert [p.name for p in tmp_path.iterdir()] == ["kept"] and (tmp_path / "kept").read_bytes() == b"old"


def test_update_copies_only_what_changed(spark, tmp_path):
    source, target = tmp_path / "source", tmp_path / "target"
    for root in (source, target):
        (root / "a b" / "empty").mkdir(parents=True)
    for name in ("same", "older", "longer", "new", "a b/blocked", "folder/under"):
        (source / name).parent.mkdir(exist_ok=True)
        (source / name).write_bytes(b"12345")
        os.utime(source / name, ns=(1_000_000_999, 1_000_000_999))
    for name, data, time in (("same", b"54321", 1_000_000_000), ("older", b"12345", 999_000_000), ("longer", b"123456", 1_000_000_000), ("extra", b"1", 0), ("folder", b"", 0)):
        (target / name).write_bytes(data)
        os.utime(target / name, ns=(time, time))
    (target / "a b" / "blocked" / "x").mkdir(parents=True)
    run = lambda k: {r.rel_path: r.status for r in cp.update_tree(spark, str(source), str(target), f"{tmp_path}/run-{k}", 4, ignore_errors=True).collect()}
    first = {"same": "skipped", "older": "copied", "longer": "copied", "new": "copied", "a b/blocked": "failed", "folder/under": "failed"}
    assert run(1) == first
    assert run(2) == {k: v.replace("copied", "skipped") for k, v in first.items()}
    assert (target / "same").read_bytes() == b"54321" and (target / "extra").exists()
    with pytest.raises(cp.CopyFailedError):
        cp.update_tree(spark, str(source), str(target), f"{tmp_path}/run-3")


def test_compared_trees_swap_their_sides(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cp, "COMPARED_BYTES", 4)
    for side, files in (("left", {"one": b"0123456789", "two": b"", "kind": b"1", "é d": b"abcdefghi"}), ("right", {"one": b"0123456x89", "two": b"", "kind/in": b"1", "e": b""})):
        for name, data in files.items():
            path = tmp_path / side / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(data)
    compare = lambda a, b: {tuple(r) for r in cp.compare_trees(spark, str(tmp_path / a), str(tmp_path / b), f"{tmp_path}/{a}-{b}").collect()}
    found = compare("left", "right")
    assert found == {("one", "content", 10, 10), ("kind", "kind", 1, 0), ("kind/in", "extra", None, 1), ("é d", "missing", 9, None), ("e", "extra", None, 0)}
    swap = {"missing": "extra", "extra": "missing"}
    assert compare("right", "left") == {(p, swap.get(d, d), b, a) for p, d, a, b in found}
    assert compare("left", "left") == set()
