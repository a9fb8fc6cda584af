"""Formatting conversations with typed content parts for training.

A turn is a role and an ordered list of parts: text, image, audio or document. A visitor writes
them into one string: text is escaped so that it cannot imitate the template's control strings,
other parts become numbered placeholders whose references and token counts are recorded. Each
turn becomes one string; joined in order, the turns are the formatted conversation, so that a
conversation of any length never has to fit into one row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa

from donorlens.llm.columns import arrow_column

# Every string that marks structure. A backslash after its first character makes it plain text;
# one already there gets another, so that reading back removes exactly one.
_MARK = r"(/?INST\]|/?s>|(?:image|audio|document):\d+>)"
_CONTROL = re.compile(r"([\[<])(\\*)" + _MARK)
_ESCAPED = re.compile(r"([\[<])\\(\\*)" + _MARK)
TURN = re.compile(r"<s>(?P<reply>.*?)</s>|\[INST\](?P<role>[^\n]*)\n(?P<text>.*?)\[/INST\]", re.DOTALL)
REPLY = "assistant"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


@dataclass
class TurnWriter:
    """Visits the parts of one turn in order.

    Texts next to each other are escaped as one, since a control string could be split over them.
    """

    text: str = ""
    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind'] or 'text'}")(part)

    def visit_text(self, part: dict) -> None:
        self.text += part["text"] or ""

    def written(self) -> str:
        self.pieces.append(escape(self.text))
        self.text = ""
        return "".join(self.pieces)

    def _attach(self, part: dict, tokens: int) -> None:
        self.pieces = [self.written(), f"<{part['kind']}:{len(self.attachments)}>"]
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "tokens": tokens})

    def visit_image(self, part: dict) -> None:
        """One token for each started tile of 28 by 28 pixels."""
        self._attach(part, -(-(part["width"] or 0) // 28) * -(-(part["height"] or 0) // 28))

    def visit_audio(self, part: dict) -> None:
        """25 tokens a second."""
        self._attach(part, -(-(part["millis"] or 0) // 40))

    def visit_document(self, part: dict) -> None:
        """A document's text is inlined after its placeholder when it has one."""
        self._attach(part, 0)
        self.visit_text(part)


PART = pa.struct(
    [("kind", pa.string()), ("text", pa.string()), ("ref", pa.string()), ("width", pa.int32()), ("height", pa.int32()), ("millis", pa.int32())]
)
PART_DDL = "struct<kind:string,text:string,ref:string,width:int,height:int,millis:int>"
FORMATTED = pa.struct(
    [
        ("formatted", pa.string()),
        ("loss_start", pa.int32()),
        ("loss_end", pa.int32()),
        ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))),
    ]
)


@arrow_column(FORMATTED)
def format_turn(roles: pa.Array, parts: pa.Array) -> list[dict]:
    """Column function of a role and its parts (`array<PART_DDL>`).

    Gives the turn's string, the code points in it that count for the loss (an assistant's whole
    text; null for other roles) and its attachments with their expanded token counts. A null role
    is empty, null parts are none, a part without kind is text.
    """
    out = []
    for role, own in zip(roles.to_pylist(), parts.to_pylist()):
        writer = TurnWriter()
        for part in own or []:
            writer.visit(part)
        text = writer.written()
        turn = {"attachments": writer.attachments, "loss_start": None, "loss_end": None}
        if role == REPLY:
            out.append(turn | {"formatted": f"<s>{text}</s>", "loss_start": 3, "loss_end": 3 + len(text)})
        else:
            name = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
            out.append(turn | {"formatted": f"[INST]{name}\n{text}[/INST]"})
    return out


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted string; the reverse of formatting texts."""
    turns = []
    for found in TURN.finditer(formatted):
        if found["reply"] is not None:
            turns.append((REPLY, unescape(found["reply"])))
        else:
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(found["role"]))
            turns.append((role, unescape(found["text"])))
    return turns
