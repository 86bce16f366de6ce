"""Compile the skill and role dimensions into native Spark column expressions.

Tagging a posting is a dictionary match of every skill's aliases over the
lower-cased title and description.  Rather than joining every posting with
every alias (a nested loop) or calling Python per row, the dimension rows are
read once on the driver and turned into one expression that looks most aliases
up among the words of the text.  Spark evaluates it in one narrow stage, with
no shuffle, on batches and streams alike.

Matching rules:

* An alias holding a CJK ideograph (U+4E00..U+9FFF) matches as a substring.
* Any other alias matches literally where the characters before and after it
  are not ``a-z`` or ``0-9`` (``\\b`` is not used: it would miss ``會sql者`` and
  ``my_sql``).
* A context-gated skill counts only when some match has a requirement cue
  lying wholly inside ``[start - window, end + window)`` code points.
* Each skill is tested independently and reported once, in ``(facet,
  lower(name))`` order.

The dimensions compiled here are bounded in size (``MAX_SKILLS`` and
``MAX_ROLES``); the builders refuse larger inputs instead of shipping an
unbounded table through the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid.functions.text import has_han, quote_regex

# Requirement cues: a context-gated skill needs one of these nearby.
REQUIREMENT_CUES = (
    "需求",
    "條件",
    "技能",
    "熟悉",
    "精通",
    "經驗",
    "requirements",
    "skills",
    "required",
    "experience",
    "familiar",
)
CONTEXT_WINDOW = 160
ROLE_FLOOR = 2.0
TITLE_BONUS = 0.75
CORE_WEIGHT = 2.0
SUPPORT_WEIGHT = 1.0

MAX_SKILLS = 5000
MAX_ROLES = 500

BEFORE = "(?<![a-z0-9])"
AFTER = "(?![a-z0-9])"
WORD = re.compile("[a-z0-9]+")


def clean_alias(alias: str | None) -> str:
    return (alias or "").strip().lower()


def alias_regex(alias: str) -> str:
    """Regex for one cleaned alias, with word-like boundaries unless it is Han text."""
    body = quote_regex(alias)
    return body if has_han(alias) else f"{BEFORE}{body}{AFTER}"


def alias_sql(alias: str, text: str, words: str) -> str:
    """SQL condition that ``text`` holds one cleaned alias; ``words`` are the text's runs of ``a-z0-9``.

    A run inside an alias is always a whole word of a text that holds it, so the
    regex only runs for aliases with other characters whose words all occur.
    """
    if has_han(alias):
        return f"contains({text}, {sql_str(alias)})"
    runs = list(dict.fromkeys(WORD.findall(alias)))
    found = [f"array_contains({words}, {sql_str(w)})" for w in runs]
    if runs != [alias]:
        found += [f"contains({text}, {sql_str(alias)})", f"{text} RLIKE {sql_str(alias_regex(alias))}"]
    return "(" + " AND ".join(found) + ")"


def _overlap_alternatives(alias: str, cue: str, window: int) -> list[str]:
    """Regex alternatives for a cue that shares characters with the alias.

    The plain ``cue .{0,g} alias`` forms cannot see a cue that overlaps the
    alias match; these literal forms cover every such placement.
    """
    a = alias_regex(alias)
    alts: list[str] = []
    if cue in alias:
        alts.append(a)
        return alts
    if alias in cue:
        start = cue.find(alias)
        while start >= 0:
            after = len(cue) - start - len(alias)
            if start <= window and after <= window:
                alts.append(quote_regex(cue[:start]) + a + quote_regex(cue[start + len(alias) :]))
            start = cue.find(alias, start + 1)
    for k in range(1, min(len(alias), len(cue))):
        if cue.endswith(alias[:k]) and len(cue) - k <= window:
            alts.append(quote_regex(cue[: len(cue) - k]) + a)
        if alias.endswith(cue[:k]) and len(cue) - k <= window:
            alts.append(a + quote_regex(cue[k:]))
    return alts


@dataclass(frozen=True)
class SkillSpec:
    skill_id: str
    name: str
    facet: int | None
    ai_era: bool
    aliases: tuple[str, ...]
    gated: bool
    order: int = 0

    def sort_key(self):
        return (self.facet if self.facet is not None else -1, (self.name or "").lower(), self.order)


@dataclass
class SkillMatcher:
    """Tagging expressions for one skill dimension."""

    specs: list[SkillSpec]
    cues: tuple[str, ...] = REQUIREMENT_CUES
    window: int = CONTEXT_WINDOW
    _sorted: list[SkillSpec] = field(init=False, repr=False)

    def __post_init__(self):
        self._sorted = sorted(self.specs, key=SkillSpec.sort_key)

    @classmethod
    def from_dimension(cls, skills: DataFrame, **kwargs) -> "SkillMatcher":
        """Build from the effective skill dimension (``operators.dimensions.skill_dim``)."""
        ord_col = "first_ord" if "first_ord" in skills.columns else None
        cols = ["skill_id", "name", "facet", "ai_era", "aliases", "require_context"]
        if ord_col:
            cols.append(ord_col)
        rows = skills.select(*cols).limit(MAX_SKILLS + 1).collect()
        if len(rows) > MAX_SKILLS:
            raise ValueError(f"skill dimension exceeds {MAX_SKILLS} rows; split the taxonomy")
        if ord_col:
            rows.sort(key=lambda r: r[ord_col])
        specs = []
        for i, r in enumerate(rows):
            aliases = []
            for a in r["aliases"] or []:
                c = clean_alias(a)
                if c and c not in aliases:
                    aliases.append(c)
            specs.append(
                SkillSpec(
                    skill_id=r["skill_id"],
                    name=r["name"],
                    facet=r["facet"],
                    ai_era=bool(r["ai_era"]),
                    aliases=tuple(aliases),
                    gated=bool(r["require_context"]),
                    order=i,
                )
            )
        return cls(specs, **kwargs)

    # -- patterns ---------------------------------------------------------
    def plain_pattern(self, spec: SkillSpec) -> str | None:
        if not spec.aliases:
            return None
        return "|".join(alias_regex(a) for a in spec.aliases)

    def context_pattern(self, spec: SkillSpec) -> str | None:
        """One regex that matches iff some alias match has a cue in its window."""
        if not spec.aliases:
            return None
        by_gap: dict[int, list[str]] = {}
        for cue in self.cues:
            gap = self.window - len(cue)
            if gap >= 0:
                by_gap.setdefault(gap, []).append(quote_regex(cue))
        aliases = "(?:" + "|".join(alias_regex(a) for a in spec.aliases) + ")"
        alts = []
        for gap, cues in sorted(by_gap.items()):
            c = "(?:" + "|".join(cues) + ")"
            alts.append(f"{c}.{{0,{gap}}}{aliases}")
            alts.append(f"{aliases}.{{0,{gap}}}{c}")
        for a in spec.aliases:
            for cue in self.cues:
                alts.extend(_overlap_alternatives(a, cue, self.window))
        return "(?s)(?:" + "|".join(alts) + ")"

    def mention_pattern(self, spec: SkillSpec) -> str | None:
        """All aliases together, longest first, for counting non-overlapping mentions."""
        if not spec.aliases:
            return None
        ordered = sorted(spec.aliases, key=lambda a: (-len(a), a))
        return "|".join(alias_regex(a) for a in ordered)

    # -- expressions ------------------------------------------------------
    def _literal_guard(self, spec: SkillSpec, text: Column) -> Column:
        """Cheap substring pre-check; the regex only runs when an alias occurs."""
        checks = [F.instr(text, a) > 0 for a in spec.aliases]
        guard = checks[0]
        for c in checks[1:]:
            guard = guard | c
        return guard

    def plain_hit(self, spec: SkillSpec, text: Column) -> Column:
        pattern = self.plain_pattern(spec)
        if pattern is None:
            return F.lit(False)
        return self._literal_guard(spec, text) & text.rlike(pattern)

    def hit(self, spec: SkillSpec, text: Column) -> Column:
        """True when the skill counts for the text (gate applied)."""
        plain = self.plain_hit(spec, text)
        if not spec.gated:
            return plain
        return plain & text.rlike(self.context_pattern(spec))

    @staticmethod
    def skill_literal(spec: SkillSpec) -> Column:
        return F.struct(
            F.lit(spec.skill_id).cast("string").alias("skill_id"),
            F.lit(spec.name).cast("string").alias("name"),
            F.lit(spec.facet).cast("int").alias("facet"),
            F.lit(spec.ai_era).cast("boolean").alias("ai_era"),
        )

    def skills(self, text: Column) -> Column:
        """``array<struct<skill_id, name, facet, ai_era>>`` of the skills found, in order."""
        if not self._sorted:
            return F.array().cast("array<struct<skill_id:string,name:string,facet:int,ai_era:boolean>>")
        return F.array_compact(
            F.array(*[F.when(self.hit(s, text), self.skill_literal(s)) for s in self._sorted])
        )

    def skills_sql(self, text: str) -> str:
        """The same expression as ``skills`` written as SQL over the column ``text``.

        Built as one string so the driver sends a single expression to the
        JVM instead of thousands of column-building calls.  The text is cut into
        words once; what is left of them after dropping all that no alias holds is
        a short list, ``w``, in which most aliases are looked up without a regex.
        """
        t = f"`{text}`"
        if not self._sorted:
            return "CAST(array() AS array<struct<skill_id:string,name:string,facet:int,ai_era:boolean>>)"
        cases = []
        for spec in self._sorted:
            lit = (
                f"named_struct('skill_id', {sql_str(spec.skill_id)}, 'name', {sql_str(spec.name)}, "
                f"'facet', CAST({'NULL' if spec.facet is None else int(spec.facet)} AS INT), "
                f"'ai_era', {'true' if spec.ai_era else 'false'})"
            )
            cond = "(" + " OR ".join(alias_sql(a, t, "w") for a in spec.aliases) + ")" if spec.aliases else "false"
            if spec.aliases and spec.gated:
                cond += f" AND {t} RLIKE {sql_str(self.context_pattern(spec))}"
            cases.append(f"CASE WHEN {cond} THEN {lit} END")
        known = sorted({w for spec in self._sorted for a in spec.aliases for w in WORD.findall(a)})
        words = f"array_intersect(split({t}, '[^a-z0-9]+'), CAST(array({', '.join(map(sql_str, known))}) AS array<string>))"
        return f"transform(array({words}), w -> array_compact(array({', '.join(cases)})))[0]"

    def gated_specs(self) -> list[SkillSpec]:
        return [s for s in self._sorted if s.gated and s.aliases]

    def alias_pairs(self) -> list[tuple[str, str]]:
        return [(s.skill_id, a) for s in self._sorted for a in s.aliases]


def sql_str(value: str) -> str:
    """A Spark SQL string literal for ``value`` (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def posting_text(title: Column, jd_text: Column) -> Column:
    """Lower-cased ``title + " " + jd_text``, nulls as empty."""
    return F.lower(F.concat_ws(" ", F.coalesce(title, F.lit("")), F.coalesce(jd_text, F.lit(""))))


@dataclass(frozen=True)
class RoleSpec:
    role: str
    in_cluster: bool
    title_keywords: tuple[str, ...]
    core: tuple[str, ...]
    supporting: tuple[str, ...]
    priority: int
    display_order: int
    label: str


@dataclass
class RoleScorer:
    """Role scoring and classification expressions for one role dimension."""

    specs: list[RoleSpec]
    floor: float = ROLE_FLOOR
    unscored: str = "other"

    @classmethod
    def from_dimension(cls, roles: DataFrame, **kwargs) -> "RoleScorer":
        rows = roles.limit(MAX_ROLES + 1).collect()
        if len(rows) > MAX_ROLES:
            raise ValueError(f"role dimension exceeds {MAX_ROLES} rows")
        specs = [
            RoleSpec(
                role=r["role"],
                in_cluster=bool(r["in_cluster"]),
                title_keywords=tuple(k.lower() for k in (r["title_keywords"] or []) if k is not None),
                core=tuple(dict.fromkeys(r["core_skills"] or [])),
                supporting=tuple(dict.fromkeys(r["supporting_skills"] or [])),
                priority=int(r["priority"]),
                display_order=int(r["display_order"]),
                label=r["role_label"],
            )
            for r in rows
        ]
        specs.sort(key=lambda s: s.priority)
        return cls(specs, **kwargs)

    @property
    def scored(self) -> list[RoleSpec]:
        return [s for s in self.specs if s.role != self.unscored]

    def score(self, spec: RoleSpec, skill_ids: Column, lower_title: Column) -> Column:
        def hits(ids: tuple[str, ...]) -> Column:
            if not ids:
                return F.lit(0)
            return F.size(F.array_intersect(skill_ids, F.array(*[F.lit(i) for i in ids])))

        score = F.lit(CORE_WEIGHT) * hits(spec.core) + F.lit(SUPPORT_WEIGHT) * hits(spec.supporting)
        if spec.title_keywords:
            bonus = F.exists(
                F.array(*[F.lit(k) for k in spec.title_keywords]), lambda k: F.instr(lower_title, k) > 0
            )
            score = score + F.when(bonus, F.lit(TITLE_BONUS)).otherwise(F.lit(0.0))
        return score.cast("double")

    def scores(self, skill_ids: Column, lower_title: Column) -> Column:
        """``array<struct<score, neg_priority, role>>`` over every scored role."""
        return F.array(
            *[
                F.struct(
                    self.score(s, skill_ids, lower_title).alias("score"),
                    F.lit(-s.priority).alias("neg_priority"),
                    F.lit(s.role).alias("role"),
                )
                for s in self.scored
            ]
        )

    def best(self, scores: Column) -> Column:
        """Highest score; ties go to the smaller priority."""
        return F.array_max(scores)

    def classify(self, best: Column) -> tuple[Column, Column]:
        """(role, role_score): below the floor, or nothing above 0, is the unscored role."""
        score = F.coalesce(best["score"], F.lit(0.0))
        role = F.when((score >= F.lit(self.floor)) & (score > 0), best["role"]).otherwise(F.lit(self.unscored))
        return role, score

    def in_cluster(self, role: Column) -> Column:
        expr = F.lit(False)
        for s in self.specs:
            if s.in_cluster and s.role != self.unscored:
                expr = F.when(role == F.lit(s.role), F.lit(True)).otherwise(expr)
        return expr
