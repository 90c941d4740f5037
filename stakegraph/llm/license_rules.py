"""Signature rules for license detection, in priority order.

Rules match against normalized text: lowercased words joined by single spaces. ``GPL-3.0`` becomes ``gpl 3 0``,
and comment markers and line breaks are ignored. Each table row is ``label | keyword | regex``. The keyword is a
prefilter: a rule only runs on texts with a word that starts with it, so every regex match must contain it.
Earlier rules take priority over later ones. A plus sign after a number is preserved, so ``GPL-2.0+`` becomes
``gpl 2 0+``. If a regex has a capturing group, only that group is reported and the rest is context.
"""

from __future__ import annotations

from dataclasses import dataclass

# Macros expanded in the rule regexes.
PATTERN_MACROS = {
    # Matches an SPDX tag up to any operand of its license expression.
    "SPDX": "spdx LICENSE identifier(?:(?: (?!or |and )[^ ]+){1,8} (?:or|and))*?",
    "LICENSE": "licen[cs]e",
    " VERSION ": "(?: ?v ?| version | )",
    "AS_PUBLISHED": "as published by the free software foundation either version",
    " OR_LATER": "(?:[+]| or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?)",
    "NONCOMMERCIAL": "non ?commercial",
    "NODERIVATIVES": "no ?deriv(?:s|atives|ative works)",
    "SHAREALIKE": "share ?alike",
    "YEAR": "(?:19|20)[0-9]{2}",
}


@dataclass(frozen=True)
class Rule:
    """A detection rule that assigns ``label`` with the given ``confidence``. ``base`` matches are never suppressed."""

    label: str
    keyword: str
    pattern: str
    confidence: float
    base: bool = False


def parse_rules(table: str, confidence: float, base: bool = False) -> list[Rule]:
    rules = []
    for line in table.strip().splitlines():
        label, keyword, pattern = (field.strip() for field in line.split(" | ", 2))
        for macro, expansion in PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        rules.append(Rule(label, keyword, pattern, confidence, base))
    return rules


# Phrases that are always reported, regardless of context.
BASE_PHRASES = """
cc-by    | cc by                  | cc by
gpl      | general public license | general public license
reserved | all rights reserved    | all rights reserved
"""

# License URLs, and SPDX tags for identifiers that are too common to match on their own.
REFERENCE_RULES = """
cc-by-nc-nd  | creativecommons | creativecommons org licenses by nc nd
cc-by-nc-sa  | creativecommons | creativecommons org licenses by nc sa
cc-by-nc     | creativecommons | creativecommons org licenses by nc
cc-by-nd     | creativecommons | creativecommons org licenses by nd
cc-by-sa     | creativecommons | creativecommons org licenses by sa
cc-by        | creativecommons | creativecommons org licenses by
cc0          | creativecommons | creativecommons org publicdomain zero
public-domain | creativecommons | creativecommons org (?:publicdomain mark|licenses publicdomain)
agpl-3.0     | gnu org         | gnu org licenses agpl(?: 3 0)?
lgpl-3.0     | gnu org         | gnu org licenses lgpl 3 0
lgpl-2.1     | gnu org         | gnu org licenses (?:old licenses )?lgpl 2 1
gpl-3.0      | gnu org         | gnu org licenses gpl 3 0
gpl-2.0      | gnu org         | gnu org licenses (?:old licenses )?gpl 2 0
gfdl         | gnu org         | gnu org (?:licenses|copyleft) fdl
apache-2.0   | apache org      | apache org licenses license 2 0
apache-1.1   | apache org      | apache org licenses license 1 1
mit          | opensource org  | opensource org licenses? mit
isc          | opensource org  | opensource org licenses? isc
bsd          | opensource org  | opensource org licenses? bsd license
mpl-2.0      | mozilla org     | mozilla org (?:en us )?mpl 2 0
epl-2.0      | eclipse org     | eclipse org legal epl (?:2 0|v20)
epl-1.0      | eclipse org     | eclipse org legal epl v10
bsl-1.0      | boost org       | boost org license 1 0
odbl         | opendatacommons | opendatacommons org licenses odbl
odc-by       | opendatacommons | opendatacommons org licenses by
pddl         | opendatacommons | opendatacommons org licenses pddl
unlicense    | unlicense org   | unlicense org
ofl          | sil org         | scripts sil org ofl
ogl-uk       | nationalarchives | nationalarchives gov uk doc open government licence
unicode      | unicode org     | unicode org (?:license|copyright)
in-copyright | rightsstatements | rightsstatements org (?:vocab|page) inc
mit-0        | spdx            | SPDX (mit 0)
mit          | spdx            | SPDX (mit)
apache-2.0   | spdx            | SPDX (apache 2 0)
apache-1.1   | spdx            | SPDX (apache 1 1)
isc          | spdx            | SPDX (isc)
zlib         | spdx            | SPDX (zlib)
x11          | spdx            | SPDX (x11)
ncsa         | spdx            | SPDX (ncsa)
postgresql   | spdx            | SPDX (postgresql)
openssl      | spdx            | SPDX (openssl)
curl         | spdx            | SPDX (curl)
unlicense    | spdx            | SPDX (unlicense)
python       | spdx            | SPDX ((?:python|psf) 2 0)
proprietary  | spdx            | SPDX (unlicensed|licenseref proprietary)
"""

# Distinctive phrases that identify a license text even when its name is missing.
LICENSE_TEXT_RULES = """
mit          | hereby granted    | hereby granted free of charge to any person obtaining a copy of this software
mit          | substantial portions | shall be included in all copies or substantial portions of the software
x11          | in advertising    | not be used in advertising or otherwise to promote the sale use or other dealings
ncsa         | deal with the     | to deal with the software without restriction
isc          | without fee       | any purpose with or without fee is hereby granted provided that the above copyright
0bsd         | without fee       | for any purpose with or without fee is hereby granted the software is provided
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software
bsd-3-clause | endorse or promote | be used to endorse or promote products derived from this software
bsd          | binary forms      | redistribution and use in source and binary forms with or without modification
apache-2.0   | to the apache     | licensed to the apache software foundation (?:asf )?under one or more contributor
apache-2.0   | use reproduction  | terms and conditions for use reproduction and distribution
bsl-1.0      | or organization   | to any person or organization obtaining a copy of the software and accompanying
zlib         | misrepresented    | the origin of this software must not be misrepresented
unlicense    | unencumbered      | free and unencumbered software released into the public domain
json         | good not evil     | the software shall be used for good not evil
beerware     | me a beer         | you can buy me a beer in return
mpl-2.0      | copy of the mpl   | if a copy of the mpl was not distributed with this file
agpl-3.0     | remote network    | remote network interaction use with the gnu general public license
gfdl         | invariant sections | with no invariant sections no front cover texts
ofl          | reserved font     | with reserved font names?
postgresql   | written agreement | without fee and without a written agreement is hereby granted
openssl      | openssl project   | includes software developed by the openssl project
php          | includes php      | this product includes php software freely available
artistic     | as perl itself    | under the same terms as perl itself
ruby         | terms as ruby     | under the same terms as ruby
cc0          | waived all        | has waived all copyright and related or neighbou?ring rights
fsfap        | without royalty   | are permitted in any medium without royalty provided the copyright notice
fsful        | unlimited permission | gives unlimited permission to copy (?:and or )?distribute
hpnd         | supporting documentation | copyright notice and this permission notice appear in supporting documentation
blessing     | here is a blessing | in place of a legal notice here is a blessing
ijg          | independent jpeg  | based in part on the work of the independent jpeg group
unicode      | unicode data      | obtaining a copy of the unicode data files
gutenberg    | anyone anywhere   | this ebook is for the use of anyone anywhere
cc-by        | unrestricted use  | permits unrestricted use distribution and reproduction in any medium provided
cc-by-nc     | use distribution  | NONCOMMERCIAL use distribution and reproduction in any medium
public-domain | states government | is a work of the united states government
"""

# License names that specify a version or variant.
EXACT_NAME_RULES = """
agpl-3.0-or-later | affero     | affero general public LICENSE VERSION 3(?: 0)? OR_LATER
agpl-3.0-or-later | affero     | affero general public LICENSE AS_PUBLISHED 3
agpl-3.0-or-later | agpl       | agpl VERSION 3(?: 0)? OR_LATER
agpl-3.0     | affero          | affero (?:general public LICENSE|gpl) VERSION 3(?: 0)?
agpl-3.0     | agpl            | agpl(?: VERSION )?3(?: 0)?
agpl-1.0     | agpl            | agpl VERSION 1(?: 0)?
lgpl-3.0-or-later | lesser general | lesser general public LICENSE AS_PUBLISHED 3
lgpl-3.0-or-later | lgpl       | lgpl VERSION 3(?: 0)? OR_LATER
lgpl-2.1-or-later | lesser general | lesser general public LICENSE AS_PUBLISHED 2 1
lgpl-2.1-or-later | lgpl       | lgpl VERSION 2 1 OR_LATER
lgpl-2.0-or-later | library general | library general public LICENSE AS_PUBLISHED 2
lgpl-3.0     | lesser          | lesser (?:general public LICENSE|gpl) VERSION 3(?: 0)?
lgpl-3.0     | lgpl            | lgpl(?: VERSION )?3(?: 0)?
lgpl-2.1     | lesser          | lesser (?:general public LICENSE|gpl) VERSION 2 1
lgpl-2.1     | lgpl            | lgpl(?: VERSION )?2 1
lgpl-2.0     | library general | library general public LICENSE VERSION 2(?: 0)?
lgpl-2.0     | lgpl            | lgpl(?: VERSION )?2(?: 0)?
gpl-3.0-or-later | general public | general public LICENSE AS_PUBLISHED 3
gpl-3.0-or-later | general public | general public LICENSE VERSION 3(?: 0)? OR_LATER
gpl-3.0-or-later | gpl         | gpl VERSION 3(?: 0)? OR_LATER
gpl-2.0-or-later | general public | general public LICENSE AS_PUBLISHED 2
gpl-2.0-or-later | general public | general public LICENSE VERSION 2(?: 0)? OR_LATER
gpl-2.0-or-later | gpl         | gpl VERSION 2(?: 0)? OR_LATER
gpl-3.0      | general public  | general public LICENSE(?: gpl)? VERSION 3(?: 0)?
gpl-3.0      | general public  | version 3 of the gnu general public LICENSE
gpl-3.0      | gpl             | gpl(?: VERSION )?3(?: 0)?
gpl-2.0      | general public  | general public LICENSE(?: gpl)? VERSION 2(?: 0)?
gpl-2.0      | general public  | version 2 of the gnu general public LICENSE
gpl-2.0      | gpl             | gpl(?: VERSION )?2(?: 0)?
gpl-1.0      | general public  | general public LICENSE VERSION 1(?: 0)?
gpl-1.0      | gpl             | gpl VERSION 1(?: 0)?
gfdl-1.3     | free documentation | free documentation LICENSE VERSION 1 3
gfdl-1.3     | gfdl            | gfdl VERSION 1 3
gfdl-1.2     | free documentation | free documentation LICENSE VERSION 1 2
gfdl-1.2     | gfdl            | gfdl VERSION 1 2
gfdl-1.1     | free documentation | free documentation LICENSE VERSION 1 1
apache-2.0   | apache          | apache (?:software )?LICENSE VERSION 2(?: 0)?
apache-2.0   | apache          | apache VERSION 2(?: 0)? LICENSEd?
apache-2.0   | apache          | (?:LICENSE|identifier|under|under the) apache VERSION 2(?: 0)?
apache-1.1   | apache          | apache (?:software )?LICENSE VERSION 1 1
apache-1.0   | apache          | apache (?:software )?LICENSE VERSION 1 0
mpl-2.0      | mozilla public  | mozilla public LICENSE VERSION 2(?: 0)?
mpl-2.0      | mpl             | mpl VERSION 2(?: 0)?
mpl-1.1      | mozilla public  | mozilla public LICENSE VERSION 1 1
mpl-1.1      | mpl             | mpl VERSION 1 1
epl-2.0      | eclipse public  | eclipse public LICENSE VERSION 2(?: 0)?
epl-2.0      | epl             | epl VERSION 2 0
epl-1.0      | eclipse public  | eclipse public LICENSE VERSION 1(?: 0)?
epl-1.0      | epl             | epl VERSION 1 0
cddl-1.1     | common development | common development and distribution LICENSE(?: cddl)? VERSION 1 1
cddl-1.1     | cddl            | cddl VERSION 1 1
cddl-1.0     | common development | common development and distribution LICENSE(?: cddl)? VERSION 1 0
cddl-1.0     | cddl            | cddl VERSION 1 0
eupl-1.2     | eupl            | eupl VERSION 1 2
eupl-1.2     | union public    | european union public LICENSE VERSION 1 2
eupl-1.1     | eupl            | eupl VERSION 1 1
artistic-2.0 | artistic        | artistic(?: LICENSE)? VERSION 2 0
artistic-1.0 | artistic        | artistic(?: LICENSE)? VERSION 1 0
bsd-4-clause | bsd             | bsd 4 clause|(?:4|four) clause bsd|original bsd LICENSE
bsd-3-clause | bsd             | bsd 3 clause|(?:3|three) clause bsd
bsd-3-clause | bsd             | (?:new|revised|modified) bsd LICENSE
bsd-2-clause | bsd             | bsd 2 clause|(?:2|two) clause bsd|simplified bsd LICENSE
bsd-2-clause | freebsd         | freebsd LICENSE
0bsd         | bsd             | zero clause bsd|bsd zero clause
0bsd         | 0bsd            | 0bsd
mit-0        | mit no attribution | mit no attribution
mit          | mit licen       | mit LICENSEd?
mit          | under the mit   | (?:LICENSEd|released|distributed|available) under the mit
mit          | licen           | LICENSE mit|LICENSEd under mit
mit          | expat           | expat LICENSE
cc-by-nc-nd  | cc by           | cc by nc nd
cc-by-nc-nd  | attribution     | attribution NONCOMMERCIAL NODERIVATIVES
cc-by-nc-nd  | namensnennung   | namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-nd  | commerciale     | pas d utilisation commerciale pas de modification
cc-by-nc-nd  | nocomercial     | nocomercial sin(?:derivadas|obraderivada)
cc-by-nc-sa  | cc by           | cc by nc sa
cc-by-nc-sa  | attribution     | attribution NONCOMMERCIAL SHAREALIKE
cc-by-nc-sa  | namensnennung   | namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc-sa  | commerciale     | pas d utilisation commerciale partage dans les mêmes conditions
cc-by-nc-sa  | nocomercial     | nocomercial compartirigual
cc-by-nc     | cc by           | cc by nc
cc-by-nc     | attribution     | attribution NONCOMMERCIAL
cc-by-nc     | namensnennung   | namensnennung nicht ?kommerziell
cc-by-nc     | commerciale     | attribution pas d utilisation commerciale
cc-by-nc     | nocomercial     | (?:atribución|reconocimiento) nocomercial
cc-by-nd     | cc by           | cc by nd
cc-by-nd     | attribution     | attribution NODERIVATIVES
cc-by-nd     | namensnennung   | namensnennung keine ?bearbeitung(?:en)?
cc-by-nd     | attribution     | attribution pas de modification
cc-by-nd     | sinderivadas    | (?:atribución|reconocimiento) sinderivadas
cc-by-sa     | cc by           | cc by sa
cc-by-sa     | attribution     | attribution SHAREALIKE
cc-by-sa     | namensnennung   | namensnennung weitergabe unter gleichen bedingungen
cc-by-sa     | attribution     | attribution partage dans les mêmes conditions
cc-by-sa     | compartirigual  | (?:atribución|reconocimiento) compartirigual
cc-by        | creative commons | creative commons (?:attribution|namensnennung|atribución|reconocimiento)
cc-by        | attribution     | attribution [1-4] [05] (?:international|unported|generic)
cc0          | cc0             | cc0(?: 1 0)?
cc0          | creative commons | creative commons (?:zero|public domain dedication)
bsl-1.0      | boost software  | boost software LICENSE
bsl-1.0      | bsl             | bsl 1 0
busl-1.1     | business source | business source LICENSE
busl-1.1     | busl            | busl 1 1
elastic-2.0  | elastic         | elastic LICENSE VERSION 2(?: 0)?
ofl-1.1      | open font       | open font LICENSE VERSION 1 1
ofl-1.1      | ofl             | ofl VERSION 1 1
cecill-b     | cecill          | cecill b
cecill-c     | cecill          | cecill c
cdla-permissive | cdla         | cdla permissive
cdla-sharing | cdla            | cdla sharing
dl-de-by     | datenlizenz     | datenlizenz deutschland namensnennung
dl-de-zero   | datenlizenz     | datenlizenz deutschland zero
polyform-noncommercial | polyform | polyform NONCOMMERCIAL
polyform-small-business | polyform | polyform small business
classpath-exception | classpath | classpath exception
llvm-exception | llvm          | llvm exceptions?
gcc-exception | gcc            | gcc (?:runtime library )?exception
"""

# Unversioned names of licenses and license families.
NAME_RULES = """
agpl         | affero          | affero (?:general public LICENSE|gpl)
agpl         | agpl            | agpl
lgpl         | general public  | (?:lesser|library) general public LICENSE
lgpl         | lgpl            | lgpl
gpl          | general public  | general public licence
gpl          | gpl             | gnu gpl|gpl LICENSEd?|under the gpl
gpl          | publique        | licence publique générale
gpl          | licencia        | licencia pública general
gfdl         | free documentation | gnu free documentation LICENSE
gfdl         | gfdl            | gfdl
apache       | apache          | apache (?:software )?LICENSE
mpl          | mozilla public  | mozilla public LICENSE
epl          | eclipse public  | eclipse public LICENSE
edl          | eclipse distribution | eclipse distribution LICENSE
cddl         | common development | common development and distribution LICENSE
cpl          | common public   | common public LICENSE
cpal         | common public   | common public attribution LICENSE
eupl         | union public    | european union public LICENSE
bsd          | bsd             | bsd (?:style |like )?LICENSEd?
isc          | isc licen       | isc LICENSEd?
x11          | x11             | x11 LICENSE
zlib         | zlib            | zlib (?:libpng )?LICENSE
libpng       | libpng          | libpng LICENSE
artistic     | artistic        | (?:perl|under the) artistic LICENSE
afl          | academic free   | academic free LICENSE
osl          | open software   | open software LICENSE
ecl          | educational community | educational community LICENSE
upl          | universal permissive | universal permissive LICENSE
ms-pl        | microsoft public | microsoft public LICENSE
ms-rl        | microsoft reciprocal | microsoft reciprocal LICENSE
apsl         | apple public    | apple public source LICENSE
ipl          | ibm public      | ibm public LICENSE
npl          | netscape public | netscape public LICENSE
spl          | sun public      | sun public LICENSE
qpl          | q public        | q public LICENSE
rpl          | reciprocal public | reciprocal public LICENSE
lpl          | lucent public   | lucent public LICENSE
zpl          | zope public     | zope public LICENSE
erlpl        | erlang public   | erlang public LICENSE
oldap        | openldap        | openldap public LICENSE
lppl         | latex project   | latex project public LICENSE
sspl         | server side     | server side public LICENSE
ncsa         | ncsa            | ncsa open source LICENSE
nasa         | nasa open       | nasa open source agreement
python       | python software | python software foundation LICENSE
php          | php licen       | php LICENSE
ruby         | ruby licen      | ruby LICENSE
vim          | vim licen       | vim LICENSE
postgresql   | postgresql      | postgresql LICENSE
openssl      | openssl         | openssl LICENSE
sleepycat    | sleepycat       | sleepycat (?:public )?LICENSE
ftl          | freetype        | freetype (?:project )?LICENSE
w3c          | w3c             | w3c (?:software (?:and document )?(?:notice and )?|document )LICENSE
unicode      | unicode         | unicode (?:inc )?LICENSE
cecill       | cecill          | cecill
mulan        | mulan           | mulan (?:psl|permissive software LICENSE)
blueoak      | blue oak        | blue oak model LICENSE
hippocratic  | hippocratic     | hippocratic LICENSE
commons-clause | commons clause | commons clause
fsl          | functional source | functional source LICENSE
wtfpl        | wtfpl           | wtfpl
unlicense    | unlicense       | the unlicense
beerware     | beer            | beer ?ware LICENSE
ofl          | open font       | open font LICENSE
ufl          | ubuntu font     | ubuntu font LICENSE
odbl         | open database   | open database LICENSE
odbl         | odbl            | odbl
odc-by       | open data commons | open data commons attribution LICENSE
pddl         | public domain   | public domain dedication and LICENSE
cdla         | community data  | community data LICENSE agreement
ogl-canada   | open government | open government LICENSE canada
ogl-uk       | open government | open government LICENSE
etalab       | licence ouverte | licence ouverte
nlod         | norwegian       | norwegian LICENSE for open government data
free-art     | art li          | free art LICENSE|licence art libre
opl          | open publication | open publication LICENSE
open-game    | open gam        | open gam(?:e|ing) LICENSE
cern-ohl     | cern o          | cern (?:ohl|open hardware LICENSE)
openrail     | openrail        | openrail(?: m)?
gutenberg    | gutenberg       | project gutenberg (?:tm )?LICENSE
cc           | creative commons | creative commons
"""

# Copyright and usage notices that do not name a license.
NOTICE_RULES = """
reserved     | alle rechte     | alle rechte vorbehalten
reserved     | tous droits     | tous droits r[eéÉ]serv[eéÉ]s
reserved     | derechos        | todos los derechos reservados|reservados todos los derechos
reserved     | diritti         | tutti i diritti (?:sono )?riservati
reserved     | direitos        | todos os direitos reservados
reserved     | alle rechten    | alle rechten voorbehouden
reserved     | wszelkie        | wszelkie prawa zastrzeżone
reserved     | права           | [Вв]се права защищены
some-reserved | some rights    | some rights reserved
proprietary  | confidential    | proprietary and confidential|confidential and proprietary
proprietary  | unauthori       | unauthori[sz]ed (?:copying|reproduction|distribution|use)(?: [^ ]+){1,10} prohibited
proprietary  | no part of      | no part of this [^ ]+ may be (?:reproduced|copied)
proprietary  | may not be      | may not be (?:reproduced|redistributed)(?: [^ ]+){1,12} permission
proprietary  | end user        | end user LICENSE agreement
no-training  | data mining     | text and data mining(?: [^ ]+){0,8} (?:reserved|prohibited)
no-training  | not be used     | (?:may|must|shall) not be used (?:to train|for training)
noncommercial | use only       | for (?:personal (?:and )?)?NONCOMMERCIAL use only
noncommercial | not for commercial | not for commercial use
research-only | only           | for (?:academic|research|educational) (?:use|purposes) only
public-domain | public domain  | (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain | public domain  | this [^ ]+ is in the public domain
public-domain | no known       | no known copyright restrictions
crown-copyright | crown copyright | crown copyright
copyright    | copyright       | copyright (?:c |© ?)?YEAR
copyright    | ©               | © ?YEAR
"""

RULES = (
    *parse_rules(BASE_PHRASES, 0.6, base=True),
    *parse_rules(REFERENCE_RULES, 0.98),
    *parse_rules(LICENSE_TEXT_RULES, 0.95),
    *parse_rules(EXACT_NAME_RULES, 0.9),
    *parse_rules(NAME_RULES, 0.75),
    *parse_rules(NOTICE_RULES, 0.5),
)
