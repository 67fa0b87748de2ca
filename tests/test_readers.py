"""Reading bitmap text files as the scanners' line layout."""

from nearvote.sources.bitmaps import read_bitmap_files, scan_lines, training_samples


def test_bitmap_files_become_samples(spark, tmp_path):
    folder = tmp_path / "train_bin"
    folder.mkdir()
    # made-up bitmap files: one plain, one with a CRLF line end, one merged file of two lines
    (folder / "3_19").write_text("0110")
    (folder / "4_2").write_bytes(b"1001\r\n")
    (folder / "7_merged").write_text("1111\n0000\n")
    (folder / "1 a_5").write_text("01x1")  # listed percent-encoded as 1%20a_5
    lines = read_bitmap_files(spark, str(folder))
    got = sorted((r.sample_id, r.label, r.bitmap) for r in training_samples(lines, dim=4).collect())
    assert got == [("3_19", "3", "0110"), ("4_2", "4", "1001"), ("7_merged", "7", "0000"), ("7_merged", "7", "1111")]
    bad = [r for r in scan_lines(lines, dim=4).collect() if r.reason is not None]
    assert [(r.sample_id, r.reason) for r in bad] == [("1 a_5", "non_digit")]
