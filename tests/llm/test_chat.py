from donorlens.llm import chat

# All turns below are made up for the tests.
EVENTS = "conv_id long, seq long, turn long, kind string, role string, text string"


def finals(spark, rows):
    got = chat.final_messages(spark.createDataFrame(rows, EVENTS)).collect()
    return sorted((r.conv_id or 0, r.turn, r.role, r.text) for r in got)


def test_deltas_edits_and_regenerations(spark):
    log = [(1, 0, 0, "message", "user", "hi"), (1, 1, 1, "message", "assistant", "he"), (1, 2, 1, "delta", None, "llo"),
           (1, 3, 1, "regenerate", "assistant", None), (1, 4, 1, "delta", None, "good "), (1, 5, 1, "delta", None, "day"),
           (1, 6, 2, "message", "user", "and?"), (1, 7, 3, "message", "assistant", "void"),
           (1, 8, 2, "edit", "user", "bye"), (1, 9, 3, "message", "assistant", "so long"),
           (None, 0, 0, "message", None, None)]
    assert finals(spark, log[::-1]) == [(0, 0, "", ""), (1, 0, "user", "hi"), (1, 1, "assistant", "good day"),
                                        (1, 2, "user", "bye"), (1, 3, "assistant", "so long")]
    assert finals(spark, log + log[:1])[1] == (1, 0, "user", "hihi")  # a repeated event counts twice


def test_control_strings_read_back(spark):
    texts = ["", "\\", "\\h", "#####", "</turn>", "<</turn>/turn>\n", "\\### Assistant: </turn> ok", "\\bh\\t", "é\n### user\nx",
             "日本 \U0001F600", "a\\"]
    roles = ["assistant", "user", "as\nsistant", "###", "", "assistant\\n", "tool </turn>", "assistant", "system", "assistant", "\\"]
    rows = [(5, i, r, t) for i, (r, t) in enumerate(zip(roles, texts))]
    out = chat.render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    r = out.select("formatted", "loss_spans", chat.read_back(out["formatted"]).alias("back"),
                   chat.learned_text(out["formatted"], out["loss_spans"]).alias("learned")).first()
    assert [(m.role, m.text) for m in r.back] == list(zip(roles, texts))
    assert r.learned == "".join(t for role, t in zip(roles, texts) if role == "assistant")
    assert r.formatted.count("</turn>") == r.formatted.count("###") == len(texts)


def test_no_events(spark):
    assert chat.formatted_digests(spark.createDataFrame([], EVENTS)).count() == 0
