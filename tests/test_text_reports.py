"""The six jobs from text file to text file, on made-up lines with faults, CRLF and repeated ids."""

from __future__ import annotations

import glob

import pytest

from tally import cli

FILES = {
    "movies-001.dat": "1::Paper Dragon::Drama|Fantasy\r\n2::Lantern, The::Fantasy\r\n3::Moon: Return::Fantasy\r\nbad line\r\n10::Quiet:: Drama ||",
    "movies-002.dat": "1::Later title::Comedy\n",
    "ratings-001.dat": "7::1::5::978300760\n7::2::4\n8::2::5\n8::3::5\n9::3::4.5\n9::99::5\n9::10::5\n9::1::9\n",
    "trips-001.csv": "B2,1/1/2015,1,2000000000\nB2,1/8/2015,1,2000000000\nB1,1/2/2015,4,40\nB10,1/2/2015,4,40\nB1,2/30/2015,4,40\n",
    "videos-001.dat": "a|u|1|Music|9|5|4.0|1\nb|u|1| Music |9|5|5.0|1\nc|u|1|News|9|5|4.5|1\nd|u|1|Art|9|5|NaN|1\ne|u|1|Art|9|5|1.0|1\n",
    "matrix_a-001": "2 0 3\n10 0 2\n2 0 1\n",
    "matrix_b-001": "0\t5 7\n2 0 -4\n",
}


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    folder = tmp_path_factory.mktemp("inbox")
    for name, text in FILES.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def _lines(folder):
    return [line for part in sorted(glob.glob(f"{folder}/part-*")) for line in open(part).read().splitlines()]


def test_parameters_and_refusals(spark, inbox, tmp_path):
    out = str(tmp_path / "out")
    cli.run(["top_fantasy_movies", "--input", inbox, "--output", out, "--k", "1", "--genre", "Drama"])
    assert _lines(out) == ["Paper Dragon\t5.0"]
    cli.run(["trips_by_weekday", "--input", f"{inbox}/trips-001.csv", "--output", out, "--thursday", "THU"])
    assert _lines(out)[-1] == "B2,THU\t4000000000,2"
    for wrong in (["--k", "0"], ["--thursday", "THU"], ["--quarantine", f"{out}-bad"], ["--tables", inbox]):
        with pytest.raises(SystemExit):
            cli.run(["top_fantasy_movies", "--input", inbox, "--output", out, *wrong])
    with pytest.raises(SystemExit):
        cli.run(["dedup_ratings", "--input", inbox, "--output", out])
    with pytest.raises(ValueError):
        cli.run(["genre_count", "--input", inbox, "--output", inbox])
