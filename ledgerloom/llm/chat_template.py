"""Declarative chat templates that define the allowed role transitions and the turn markers."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class RoleSpec:
    """A role's markers, its allowed next roles, and whether it can end a conversation."""

    opening: str
    closing: str
    followed_by: tuple[str, ...]
    is_trained: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format: `begin`, then each turn's text wrapped in its role's markers.

    For an unknown role, the role name and text are delimited by the three `other_role` markers.
    `train_on_closing` also includes a trained turn's closing marker in the loss.

    Text is escaped to prevent marker injection: a backslash is inserted after the first character
    of each embedded marker, and existing backslashes are doubled.
    """

    begin: str
    first_roles: tuple[str, ...]
    roles: Mapping[str, RoleSpec]
    other_role: tuple[str, str, str]
    train_on_closing: bool = False

    def __post_init__(self):
        markers = self.markers
        if any(len(marker) < 2 or "\\" in marker for marker in markers):
            raise ValueError("a marker needs two characters or more, and no backslash")
        suffixes = {marker[i:] for marker in markers for i in range(1, len(marker))}
        prefixes = {marker[:i] for marker in markers for i in range(1, len(marker))}
        if suffixes & prefixes or any(
            marker in affix for marker in markers for affix in suffixes | prefixes
        ):
            raise ValueError("markers must not overlap or contain one another")
        openings = {
            self.begin,
            self.other_role[0],
            *(role.opening for role in self.roles.values()),
        }
        if len(openings) < len(self.roles) + 2:
            raise ValueError("each role needs an opening of its own")

    @property
    def markers(self) -> list[str]:
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return sorted({self.begin, *self.other_role, *role_markers})

    @property
    def marker_pattern(self) -> str:
        """A regular expression matching any marker, valid in both Python and Java."""
        return "|".join(map(re.escape, self.markers))

    def parse(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn in `formatted_text`."""
        role_by_opening = {role.opening: name for name, role in self.roles.items()}
        pieces = re.split(f"({self.marker_pattern})", formatted_text)
        for before, marker, after in zip(
            pieces[:-1:2], pieces[1::2], pieces[2::2], strict=True
        ):
            if marker in role_by_opening:
                yield role_by_opening[marker], unescape(after)
            elif marker == self.other_role[1]:
                yield unescape(before), unescape(after)


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    first_roles=("system", "user"),
    roles={
        "system": RoleSpec("[SYSTEM]", "[/SYSTEM]", followed_by=("user",)),
        "user": RoleSpec("[INST]", "[/INST]", followed_by=("assistant",)),
        "assistant": RoleSpec(
            "[ANSWER]",
            "</s>",
            followed_by=("user", "tool"),
            is_trained=True,
            may_end=True,
        ),
        "tool": RoleSpec("[TOOL]", "[/TOOL]", followed_by=("assistant", "tool")),
    },
    other_role=("[ROLE]", "[TEXT]", "[/ROLE]"),
)
