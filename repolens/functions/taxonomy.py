"""File extensions and the four language taxonomies used by the reports.

* ``A`` - expertise taxonomy; unmatched paths are ``Other``.
* ``B`` - team-selection taxonomy: A plus Ruby and Documentation; unmatched is NULL.
* ``C`` - language-share taxonomy of seven languages; unmatched is NULL.
* ``D`` - contribution categories Code / Documentation / Other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Taxonomy A: language -> lower-case extensions.
TAXONOMY_A = {
    "Python": ["py", "ipynb"],
    "R": ["r", "rmd", "qmd"],
    "JavaScript/TypeScript": ["js", "jsx", "ts", "tsx"],
    "Java": ["java"],
    "C/C++": ["c", "cpp", "h", "hpp"],
    "Go": ["go"],
    "PHP": ["php"],
    "SQL": ["sql"],
    "HTML": ["html", "htm"],
    "CSS": ["css", "scss", "sass"],
}

# Taxonomy B: taxonomy A plus these two languages.
TAXONOMY_B = {**TAXONOMY_A, "Ruby": ["rb"], "Documentation": ["md", "docx", "txt", "tex"]}

# Taxonomy C: the seven languages of the language-share report.
TAXONOMY_C = {
    "Python": ["py"],
    "R": ["r"],
    "JavaScript": ["js"],
    "C": ["c"],
    "C++": ["cpp"],
    "C#": ["cs"],
    "Java": ["java"],
}

# Taxonomy D: contribution categories.
TAXONOMY_D = {
    "Code": ["r", "py", "c", "js", "java"],
    "Documentation": ["md", "docx", "pdf", "qmd", "rmd", "pptx", "doc"],
}

TAXONOMIES = {"a": (TAXONOMY_A, "Other"), "b": (TAXONOMY_B, None), "c": (TAXONOMY_C, None), "d": (TAXONOMY_D, "Other")}

# Languages each project type needs (taxonomy B labels); other types keep all.
PROJECT_TYPE_LANGUAGES = {
    "backend": ["Python", "R", "Java", "C/C++", "Go", "Ruby", "PHP", "SQL"],
    "frontend": ["JavaScript/TypeScript", "HTML", "CSS"],
    "docs": ["Documentation", "R"],
}

BACKEND_LANGUAGES = ["Python", "R", "Java", "C/C++", "Go", "Ruby", "PHP", "SQL"]
FRONTEND_LANGUAGES = ["JavaScript/TypeScript", "HTML", "CSS"]


def extension(path: Column | str) -> Column:
    """Lower-cased trailing extension: letters or digits of any script after the last dot, else ''."""
    c = F.col(path) if isinstance(path, str) else path
    return F.lower(F.regexp_extract(c, r"\.([\p{L}\p{N}]+)$", 1))


def label(ext: Column | str, taxonomy: str) -> Column:
    """Label of an extension under taxonomy ``a``, ``b``, ``c`` or ``d``."""
    mapping, unmatched = TAXONOMIES[taxonomy]
    c = F.col(ext) if isinstance(ext, str) else ext
    expr = None
    for name, exts in mapping.items():
        cond = c.isin(*exts)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(unmatched))


def project_languages(project_type: str) -> list[str] | None:
    """Languages a project type keeps, or None for all."""
    return PROJECT_TYPE_LANGUAGES.get(project_type)
