"""ZIP archives expand to exactly the members written into them."""

from __future__ import annotations

import io
import os
import zipfile

from sinistral.sources import archives, members

CLAIMS = "Despesas com Eventos / Sinistros"

# Invented ledger content for the test.
LEDGER = f"REG_ANS;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\n701;{CLAIMS};0;10,50\n".encode("latin-1")


def _zip(entries: dict[str, bytes], folders: tuple[str, ...] = ()) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for folder in folders:
            zf.writestr(zipfile.ZipInfo(folder), b"")
        for name, data in entries.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_archives_round_trip(spark, scratch_dir):
    inner = _zip({"x.csv": LEDGER})
    written = {
        "3T2025.zip": {"a.csv": LEDGER, "sub/b.txt": LEDGER.replace(b";", b"\t"), "nested.zip": inner, "empty.csv": b""},
        "2T2025.zip": {"c.csv": LEDGER},
    }
    os.makedirs(os.path.join(scratch_dir, "2025"))
    for name, entries in written.items():
        with open(os.path.join(scratch_dir, "2025", name), "wb") as f:
            f.write(_zip(entries, folders=("sub/",)))
    with open(os.path.join(scratch_dir, "1T2025.zip"), "wb") as f:
        f.write(b"not an archive")  # made up for the test: a broken download

    got = archives.read_archives(spark, scratch_dir).collect()
    assert sorted((r.archive, r.member, bytes(r.content)) for r in got) == sorted(
        (a, m, c) for a, entries in written.items() for m, c in entries.items()
    )
    assert all(r.landed_at is not None for r in got)

    status = {r.archive: (r.readable, r.n_members) for r in archives.archive_status(spark, scratch_dir).collect()}
    assert status == {"3T2025.zip": (True, 4), "2T2025.zip": (True, 1), "1T2025.zip": (False, 0)}

    lines = members.scan_ledger_files(archives.read_archives(spark, scratch_dir)).collect()
    assert sorted((r.archive, r.member, r.reg_ans, r.vl_saldo_final) for r in lines) == [
        ("2T2025.zip", "c.csv", "701", "10,50"),
        ("3T2025.zip", "a.csv", "701", "10,50"),
        ("3T2025.zip", "sub/b.txt", "701", "10,50"),
    ]
