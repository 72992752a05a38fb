"""Pairs of conversations become a prompt and two masked completions."""

from panelspark.llm.preferences import TURNS, format_preferences, gather_turns

# Made-up chat turns.
U, A, B = ("user", "Hi"), ("assistant", "Hello!"), ("assistant", "Go away")


def test_common_turns_are_rendered_once_and_answers_are_learned(spark):
    rows = [(1, [U, A, U], [U, B]), (2, [U, A], [U, A]), (3, [], [U]), (4, None, None), (5, [U, ("assistant", None)], [U])]
    pairs = spark.createDataFrame(rows, f"id int, chosen {TURNS}, rejected {TURNS}")
    out = {r["id"]: r for r in format_preferences(pairs).collect()}
    assert out[1]["prompt"] == "<|user|>\nHi<|end|>\n"
    assert out[1]["chosen_completion"] == "<|assistant|>\nHello!<|end|>\n<|user|>\nHi<|end|>\n"
    learned = [out[1]["chosen_completion"][r["start"]:r["end"]] for r in out[1]["chosen_learned"]]
    assert learned == ["Hello!<|end|>\n"]
    assert out[1]["rejected_completion"] == "<|assistant|>\nGo away<|end|>\n"
    assert (out[2]["prompt_turns"], out[2]["chosen_completion"], out[2]["rejected_completion"]) == (2, "", "")
    assert (out[3]["prompt"], out[3]["chosen_completion"]) == ("", "")
    assert (out[4]["prompt"], out[4]["prompt_turns"]) == ("", 0)
    assert out[5]["chosen_completion"] == "<|assistant|>\n<|end|>\n" and out[5]["rejected_completion"] == ""


def test_turns_are_gathered_in_order_without_repeats(spark):
    turns = spark.createDataFrame([(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (1, 3, None, None)],
                                  "conv_id int, turn int, role string, text string")
    assert [tuple(t) for t in gather_turns(turns).first()["turns"]] == [("user", "a"), ("assistant", "b"), ("", "")]
