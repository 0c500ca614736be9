"""Signatures for detecting license notices, in descending order of confidence.

Each line has a label, prefilter keywords (every match contains at least one) and a regular expression. The
regex runs on lower-case words separated by single spaces, so "Apache-2.0" is normalized to "apache 2 0". It must
match whole words. Two shorthands are expanded: LICENSE for either spelling, and V for an optional "version" or "v".
"""

from typing import NamedTuple

SHORTHANDS = {"LICENSE": "licen[cs]e", "V": "(?:version |v ?)?"}


class Signature(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float
    is_base: bool = False


# URLs where licenses are published.
LICENSE_URLS = r"""
apache-2.0          apache           apache org licenses license 2 0
apache-1.1          apache           apache org licenses license 1 1
mit                 opensource       opensource org licenses? mit
bsd-3-clause        opensource       opensource org licenses? bsd 3 clause
bsd-2-clause        opensource       opensource org licenses? bsd 2 clause
isc                 opensource       opensource org licenses? isc
agpl-3.0            gnu              gnu org licenses agpl(?: 3 0)?
lgpl-2.1            gnu              gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0            gnu              gnu org licenses lgpl 3 0
gpl-2.0             gnu              gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0             gnu              gnu org licenses gpl 3 0
gfdl                gnu              gnu org (?:licenses|copyleft) fdl
mpl-2.0             mozilla          mozilla org (?:en us )?mpl 2 0
epl-2.0             eclipse          eclipse org legal epl (?:2 0|v20)
epl-1.0             eclipse          eclipse org legal epl v10
bsl-1.0             boost            boost org license 1 0 txt
unlicense           unlicense        unlicense org
wtfpl               wtfpl            wtfpl net
ofl                 sil              scripts sil org ofl
cc0-1.0             creativecommons  creativecommons org publicdomain zero 1 0
public-domain       creativecommons  creativecommons org publicdomain mark 1 0
cc-by-nc-nd         creativecommons  creativecommons org licenses by nc nd \d \d
cc-by-nc-sa         creativecommons  creativecommons org licenses by nc sa \d \d
cc-by-nc            creativecommons  creativecommons org licenses by nc \d \d
cc-by-nd            creativecommons  creativecommons org licenses by nd \d \d
cc-by-sa            creativecommons  creativecommons org licenses by sa \d \d
cc-by               creativecommons  creativecommons org licenses by \d \d
odbl                opendatacommons  opendatacommons org licenses odbl
odc-by              opendatacommons  opendatacommons org licenses by
pddl                opendatacommons  opendatacommons org licenses pddl
ogl-uk              nationalarchives nationalarchives gov uk doc open government licence
"""

# License names that specify the version or variant.
FULL_NAMES = r"""
agpl-3.0            affero           (?:gnu )?affero general public LICENSE V3(?: 0)?
lgpl-3.0            lesser           (?:gnu )?lesser general public LICENSE V3(?: 0)?
lgpl-2.1            lesser           (?:gnu )?lesser general public LICENSE V2 1
lgpl-2.0            gnu              gnu library general public LICENSE V2(?: 0)?
gpl-3.0             license,licence  (?:gnu )?general public LICENSE V3(?: 0)?
gpl-2.0             license,licence  (?:gnu )?general public LICENSE V2(?: 0)?
gpl-1.0             license,licence  (?:gnu )?general public LICENSE V1(?: 0)?
agpl-3.0            affero           gnu affero general public LICENSE as published by (?:\w+ ){4,6}version 3
lgpl-3.0            lesser           gnu lesser general public LICENSE as published by (?:\w+ ){4,6}version 3
lgpl-2.1            lesser           gnu lesser general public LICENSE as published by (?:\w+ ){4,6}version 2 1
gpl-3.0             gnu              gnu general public LICENSE as published by (?:\w+ ){4,6}version 3
gpl-2.0             gnu              gnu general public LICENSE as published by (?:\w+ ){4,6}version 2
gfdl-1.3            gnu              gnu free documentation LICENSE V1 3
gfdl-1.2            gnu              gnu free documentation LICENSE V1 2
apache-2.0          apache           apache (?:software )?LICENSE V2(?: 0)?
apache-1.1          apache           apache (?:software )?LICENSE V1 1
mpl-2.0             mozilla          mozilla public LICENSE V2(?: 0)?
mpl-1.1             mozilla          mozilla public LICENSE V1 1
epl-2.0             eclipse          eclipse public LICENSE V2(?: 0)?
epl-1.0             eclipse          eclipse public LICENSE V1(?: 0)?
eupl-1.2            license,licence  european union public LICENSE V1 2
eupl-1.1            license,licence  european union public LICENSE V1 1
artistic-2.0        artistic         artistic LICENSE V2(?: 0)?
artistic-1.0        artistic         artistic LICENSE V1(?: 0)?
bsd-4-clause        bsd              (?:4 clause|four clause|original) bsd LICENSE
bsd-3-clause        bsd              (?:3 clause|three clause|new|revised|modified) bsd LICENSE
bsd-2-clause        bsd              (?:2 clause|two clause|simplified) bsd LICENSE
0bsd                bsd              (?:zero clause bsd|bsd zero clause)(?: LICENSE)?
mit-0               attribution      mit no attribution(?: LICENSE)?
cc0-1.0             commons          creative commons (?:zero|cc0)(?: V1 0)?(?: universal)?
cc-by-nc-nd         attribution      (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa         attribution      (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc            attribution      (?:creative commons )?attribution non ?commercial
cc-by-nd            attribution      (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-sa            attribution      (?:creative commons )?attribution share ?alike
cc-by               commons          creative commons attribution(?: \d \d)?
cc-by-nc            namensnennung    namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-sa            namensnennung    namensnennung weitergabe unter gleichen bedingungen
cc-by-nc            commerciale      attribution pas d utilisation commerciale
cc-by-sa            partage          attribution partage dans les mêmes conditions
cc-by-nc            nocomercial      (?:reconocimiento|atribución) nocomercial
cc-by-sa            compartirigual   (?:reconocimiento|atribución) compartirigual
cdla-permissive     permissive       community data LICENSE agreement permissive
cdla-sharing        license,licence  community data LICENSE agreement sharing
ofl-1.1             font             (?:sil )?open font LICENSE V1 1
elastic-2.0         elastic          elastic LICENSE V2(?: 0)?
polyform-nc         polyform         polyform non ?commercial(?: LICENSE)?
polyform-shield     polyform         polyform shield(?: LICENSE)?
ogl-canada          license,licence  open government LICENSE canada
"""

# Sentences from the body of a license.
CLAUSES = r"""
mit                 hereby           permission is hereby granted free of charge to any person obtaining a copy
mit                 portions         this permission notice shall be included in all copies or substantial portions
bsl-1.0             hereby           permission is hereby granted free of charge to any person or organization
isc                 hereby           distribute this software for any purpose with or without fee is hereby granted
hpnd                hereby           and its documentation for any purpose and without fee is hereby granted
postgresql          hereby           without fee and without a written agreement is hereby granted
bsd                 redistribution   redistribution and use in source and binary forms with or without modification
bsd                 redistributions  redistributions in binary form must reproduce the above copyright notice
bsd-3-clause        endorse          may (?:not )?be used to endorse or promote products derived from this software
bsd-4-clause        mentioning       all advertising materials mentioning features or use of this software
apache-2.0          asf              licensed to the apache software foundation asf under one or more contributor
apache-2.0          applicable       unless required by applicable law or agreed to in writing software distributed
mpl-2.0             mpl              if a copy of the mpl was not distributed with this file
mpl-2.0             incompatible     this source code form is incompatible with secondary licenses
epl                 accompanying     the accompanying materials are made available under the terms of the eclipse
zlib                misrepresented   the origin of this software must not be misrepresented
unlicense           unencumbered     this is free and unencumbered software released into the public domain
cc0-1.0             waived           has waived all copyright and related or neighbou?ring rights
beerware            beer             you can buy me a beer in return
json                evil             the software shall be used for good not evil
blessing            blessing         in place of a legal notice here is a blessing
gfdl                invariant        with no invariant sections no front cover texts
fsfap               royalty          are permitted in any medium without royalty provided the copyright notice
ofl                 font             this font software is licensed under the sil
verbatim            verbatim         everyone is permitted to copy and distribute verbatim copies
classpath-exception classpath        subject to the classpath exception
gcc-exception       gcc              gcc runtime library exception
llvm-exception      llvm             with llvm exceptions?
"""

# SPDX-style short identifiers, as used in package metadata.
SPDX_IDENTIFIERS = r"""
mit-0               spdx             spdx license identifier mit 0
mit                 spdx             spdx license identifier mit
isc                 spdx             spdx license identifier isc
zlib                spdx             spdx license identifier zlib
unlicense           spdx             spdx license identifier unlicense
apache-2.0          apache           apache V2 0
agpl-3.0            agpl,agplv3      agpl V3(?: 0)?|agplv3
lgpl-3.0            lgpl,lgplv3      lgpl V3(?: 0)?|lgplv3
lgpl-2.1            lgpl,lgplv2      (?:lgpl V|lgplv)2 1
gpl-3.0             gpl,gplv3        gpl V3(?: 0)?|gplv3
gpl-2.0             gpl,gplv2        gpl V2(?: 0)?|gplv2
gfdl-1.3            gfdl             gfdl V1 3
bsd-4-clause        bsd              bsd 4 clause
bsd-3-clause        bsd              bsd 3 clause
bsd-2-clause        bsd              bsd 2 clause
0bsd                0bsd             0bsd
mpl-2.0             mpl              mpl V2 0
mpl-1.1             mpl              mpl V1 1
epl-2.0             epl              epl V2 0
epl-1.0             epl              epl V1 0
cddl                cddl             cddl V1 [01]
eupl-1.2            eupl             eupl V1 2
bsl-1.0             bsl              bsl 1 0
busl                busl             busl 1 1
sspl                sspl             sspl V1(?: 0)?
afl                 afl              afl V(?:2 1|3 0)
osl                 osl              osl V(?:2 1|3 0)
ofl-1.1             ofl              ofl V1 1
lppl                lppl             lppl V1 3[ac]?
cecill              cecill           cecill(?: [bc]| V2(?: [01])?)?
wtfpl               wtfpl            wtfpl
odbl                odbl             odbl(?: V1 0)?
odc-by              odc              odc by(?: V1 0)?
pddl                pddl             odc pddl|pddl 1 0
cdla-permissive     cdla             cdla permissive
cdla-sharing        cdla             cdla sharing
cc0-1.0             cc0              cc0(?: 1 0)?
cc-by-nc-nd         cc               cc by nc nd(?: \d \d)?
cc-by-nc-sa         cc               cc by nc sa(?: \d \d)?
cc-by-nc            cc               cc by nc(?: \d \d)?
cc-by-nd            cc               cc by nd(?: \d \d)?
cc-by-sa            cc               cc by sa(?: \d \d)?
cc-by               cc               cc by(?: \d \d)?
openrail            openrail         openrail(?: [ms])?
cern-ohl            ohl              cern ohl(?: [psw])?
"""

# License names without a version.
SHORT_NAMES = r"""
agpl                affero           (?:gnu )?affero (?:general public LICENSE|gpl)
lgpl                license,licence  (?:gnu )?(?:lesser|library) general public LICENSE
gpl                 gnu              gnu (?:gpl|(?:general )?public LICENSE)
gpl                 générale         licence publique générale(?: gnu)?
gpl                 licencia         licencia pública general(?: de gnu)?
gfdl                gnu              gnu (?:free documentation LICENSE|fdl)
apache              apache           apache (?:software LICENSE|licence|lizenz)
mit                 licence,lizenz   mit (?:licence|lizenz veröffentlicht)
mit                 licence,licencia (?:sous licence|bajo (?:la )?licencia) mit
mit                 expat,x11        (?:expat|x11) LICENSE
bsd                 bsd              bsd (?:style |like )?LICENSE
isc                 isc              isc LICENSE
mpl                 mozilla          mozilla public LICENSE
npl                 netscape         netscape public LICENSE
epl                 eclipse          eclipse public LICENSE
edl                 eclipse          eclipse distribution LICENSE
cddl                license,licence  common development and distribution LICENSE
cpl                 license,licence  common public LICENSE
cpal                attribution      common public attribution LICENSE
eupl                license,licence  european union public LICENSE
artistic            artistic         (?:perl )?artistic LICENSE
artistic            perl             under the same terms as perl itself
bsl-1.0             boost            boost software LICENSE
zlib                zlib             zlib (?:libpng )?LICENSE
psf                 python           python software foundation LICENSE
php                 php              php LICENSE
ruby                ruby             ruby LICENSE
openssl             openssl          openssl LICENSE
postgresql          postgresql       postgresql LICENSE
ncsa                ncsa             ncsa open source LICENSE
ms-pl               microsoft        microsoft public LICENSE
ms-rl               reciprocal       microsoft reciprocal LICENSE
apsl                license,licence  apple public source LICENSE
afl                 license,licence  academic free LICENSE
osl                 license,licence  open software LICENSE
ecl                 license,licence  educational community LICENSE
upl                 permissive       universal permissive LICENSE
lppl                latex            latex project public LICENSE
zpl                 zope             zope public LICENSE
mulanpsl            mulan            mulan (?:psl|permissive software LICENSE)
blueoak             oak              blue oak model LICENSE
w3c                 w3c              w3c (?:software|document) (?:and document )?(?:notice and )?LICENSE
unicode             unicode          unicode (?:inc )?LICENSE(?: agreement)?
ofl                 font             (?:sil )?open font LICENSE
unlicense           unlicense        the unlicense
busl                license,licence  business source LICENSE
sspl                license,licence  server side public LICENSE
fsl                 license,licence  functional source LICENSE
commons-clause      commons          commons clause(?: LICENSE condition)?
hippocratic         hippocratic      hippocratic LICENSE
openrail            license,licence  (?:open )?responsible ai LICENSE
cern-ohl            cern             cern open hardware LICENSE
odbl                license,licence  open database LICENSE
odc-by              commons          open data commons attribution LICENSE
pddl                dedication       public domain dedication and LICENSE
ogl-uk              license,licence  open government LICENSE
etalab              ouverte          licence ouverte
dl-de               datenlizenz      datenlizenz deutschland
fal                 license,licence  free art LICENSE|licence art libre
creative-commons    commons          creative commons (?:LICENSE|lizenz)
"""

# Generic phrases that are always reported, even when nested in a more specific match.
BASE_PHRASES = r"""
mit                 license          mit license
apache              apache           apache license
gpl                 license          general public license
"""

# Rights statements that do not name a license.
RIGHTS_RESERVED_NOTICES = r"""
proprietary         reserved         all rights reserved
proprietary         vorbehalten      alle rechte vorbehalten
proprietary         réservés         tous droits réservés
proprietary         reservados       todos (?:los derechos|os direitos) reservados
proprietary         riservati        tutti i diritti (?:sono )?riservati
proprietary         voorbehouden     alle rechten voorbehouden
proprietary         proprietary      proprietary and confidential|confidential and proprietary
proprietary         reproduced       no part of this \w+ may be reproduced
proprietary         prohibited       unauthori[sz]ed (?:copying|reproduction|distribution) (?:\w+ ){1,8}prohibited
eula                license,licence  end user LICENSE agreement
non-commercial      commercial       for non commercial (?:use|purposes) only|not for commercial use
research-only       purposes         for (?:academic |non profit )?research purposes only
no-ai-training      train,training   (?:may|must|shall) not be used (?:to train|for training) (?:ai|machine learning)
no-data-mining      mining           text and data mining (?:\w+ ){0,6}(?:reserved|prohibited)
public-domain       domain           (?:released|placed|dedicated) (?:in|into|to) the public domain
"""


def parse_signatures(
    table: str, confidence: float, is_base: bool = False
) -> list[Signature]:
    """Parse a table in the format above into signatures, expanding any shorthands."""
    signatures = []
    for line in table.strip().splitlines():
        label, keywords, pattern = line.split(maxsplit=2)
        for shorthand, expansion in SHORTHANDS.items():
            pattern = pattern.replace(shorthand, expansion)
        signatures.append(
            Signature(label, tuple(keywords.split(",")), pattern, confidence, is_base)
        )
    return signatures


SIGNATURES = (
    *parse_signatures(LICENSE_URLS, 0.98),
    *parse_signatures(FULL_NAMES, 0.95),
    *parse_signatures(CLAUSES, 0.9),
    *parse_signatures(SPDX_IDENTIFIERS, 0.85),
    *parse_signatures(SHORT_NAMES, 0.8),
    *parse_signatures(BASE_PHRASES, 0.75, is_base=True),
    *parse_signatures(RIGHTS_RESERVED_NOTICES, 0.5),
)
