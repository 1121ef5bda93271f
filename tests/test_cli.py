from amity.__main__ import available, main


def test_every_job_is_runnable_from_the_command_line():
    names = available()
    assert "recommend_friends" in names and "to_edges" in names and "stream_rating_ingest" in names


def test_listing_prints_job_names(capsys):
    main(["--list"])
    out = capsys.readouterr().out.split()
    assert out == sorted(available())
