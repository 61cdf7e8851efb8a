"""Synthetic labelled tokens for training the secret scanner on an unlabelled corpus.

Ordinary tokens join words in the style of identifiers, paths and URLs. The words come from the corpus and from
a software vocabulary, since prose in any language quotes code. Random tokens are hashes in common key
encodings. All pseudo-random choices are hash-based, so the same corpus always produces the same samples.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    create_map,
    explode,
    format_string,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from almoner.llm.corpus import bounded_sample, text_or_empty
from almoner.llm.secret_scan import SecretScanConfig

SOFTWARE_SAMPLES = 60_000
MAX_RANDOM_CHARS = 44

# Common words in code identifiers and URL slugs.
SOFTWARE_WORDS = """
abstract account adapter aggregate algorithm analysis and application approximate archive argument array
assembly async attribute author available backup batch binary block boolean boundary browser buffer builder
bytes cache callback category channel checkpoint child class client cloud cluster column command comment
compression config connection context controller copy count create current custom database debug default
definition deploy device directory display document download driver duplicate dynamic edge element empty
encoding engine environment equal error event example exception execution expected export factory feature
field file filter flow folder format frame frequency from function gateway generator get global graph group
handler hash header height history http image implementation index information input install instance interface
invalid item job join keyword known label language layout length level library lifecycle link listener local
logging lookup manager mapping matrix maximum memory message method minimum model module monthly multiple name
network new node notify null number object of offset operation option output overview package page parameter
parser partition platform plugin policy pool position previous primary private project property provider proxy
public python query queue random reader record reference release remove report request resolver resource
response result row runtime sample schema script search security sequence server service session settings
shared shuffle size snapshot software split stack standard state storage stream string subject summary support
switch symbol system table task template test the thread threshold timestamp to transform type update upload
user utility value vector version widget window with worker wrapper writer year zone
""".split()

# Acronyms, abbreviations, and the names of encodings, ciphers and CPU architectures.
ABBREVIATIONS = """
aarch64 aes amd64 api args arm64 aws base64 bin bzip2 cdn cfg cmd com cpu css csv ctx db dev dns docs etc fs
gcc gnu gpu grpc gzip h264 hdfs html https i18n i386 id img int32 io ipv6 iso8601 jdbc jdk jpg js json jvm
k8s lib linux md5 msg mysql npm oauth2 org pdf php pkg png py rpc rsa s3 sdk sha256 smtp sql src ssh ssl std
svg tcp tls tmp txt udp ui url usr utf8 uuid var win32 www x509 x86_64 xml yaml
""".split()


def generate_labelled_samples(
    documents: DataFrame, config: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Generate class-balanced samples with columns ``token`` and ``is_random``, even if the corpus has no words."""
    trigrams = regexp_extract_all(
        text_or_empty(), lit(r"\b[A-Za-z]{1,30}(?: [A-Za-z]{1,30}){2}\b"), 0
    )
    corpus_phrases = bounded_sample(
        documents, config.max_training_documents, "secret samples"
    ).select(explode(trigrams))
    software_phrases = documents.sparkSession.range(SOFTWARE_SAMPLES).select(
        _generate_software_phrase(col("id"))
    )
    phrase = col("phrase")
    tokens_by_label = create_map(
        lit(False), _to_identifier(phrase), lit(True), _to_random_key(phrase, config)
    )
    return (
        corpus_phrases.union(software_phrases)
        .toDF("phrase")
        .select(explode(tokens_by_label).alias("is_random", "token"))
    )


def _random_int(upper_bound: int | Column, salt: str, *keys: Column) -> Column:
    return pmod(F.hash(lit(salt), *keys), lit(upper_bound))


def _random_choice(choices: list[Column], salt: str, *keys: Column) -> Column:
    return array(*choices)[_random_int(len(choices), salt, *keys)]


def _generate_software_phrase(sample_id: Column) -> Column:
    """Generate three to six space-separated parts: mostly words, with some abbreviations, numbers and versions."""

    def generate_part(position: Column) -> Column:
        word, abbreviation = (
            lit(vocab)[_random_int(len(vocab), "word", sample_id, position)]
            for vocab in (SOFTWARE_WORDS, ABBREVIATIONS)
        )
        small_int = _random_int(32, "number", sample_id, position)
        year = 1990 + _random_int(40, "year", sample_id, position)
        numbers = [format_string(fmt, small_int) for fmt in ("%d", "%02d", "v%d")] + [
            year.cast("string")
        ]
        kind = _random_int(10, "kind", sample_id, position)
        return (
            when(kind < 7, word)
            .when(kind < 9, abbreviation)
            .otherwise(_random_choice(numbers, "form", sample_id, position))
        )

    return array_join(
        transform(
            sequence(lit(1), 3 + _random_int(4, "parts", sample_id)), generate_part
        ),
        " ",
    )


def _to_identifier(phrase: Column) -> Column:
    lower_case = lower(phrase)
    title_case = initcap(phrase)
    with_acronym = concat(
        upper(substring_index(phrase, " ", 1)), regexp_extract(title_case, " .*", 0)
    )
    cased = _random_choice(
        [
            phrase,
            lower_case,
            lower_case,
            title_case,
            title_case,
            with_acronym,
            upper(phrase),
        ],
        "case",
        phrase,
    )
    return replace(
        cased,
        lit(" "),
        _random_choice(
            [lit(separator) for separator in ("", "", "_", "-", "/")], "joint", phrase
        ),
    )


def _to_random_key(phrase: Column, config: SecretScanConfig) -> Column:
    digest = sha2(phrase, 384)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/", "")
    letters = translate(base64, "+/0123456789", "")
    single_case = [
        convert_case(mixed_case)
        for mixed_case in (alphanumeric, letters)
        for convert_case in (lower, upper)
    ]
    encodings = [
        digest,
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        *single_case,
    ]
    length = config.min_chars + _random_int(
        max(MAX_RANDOM_CHARS - config.min_chars, 0) + 1, "length", phrase
    )
    return left(_random_choice(encodings, "encoding", phrase), length)
