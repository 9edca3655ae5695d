"""Signature rules of software, data and content licences.

Each line names a level, a keyword, a label and a pattern. Patterns match
lower-case words with one space between them, so "GPL-3.0" reads "gpl 3 0". The
keywords, joined by "+", start words of every text that the pattern can match.
Levels: 1 a precise notice or identifier, 2 a licence by name, 3 a general hint.
"""

from __future__ import annotations

from typing import NamedTuple

# Phrases that always count, whatever else stands around them.
BASE_RULES = """
2 cc cc-by cc by
2 licen gpl general public license
3 reserved reserved all rights reserved
"""

SIGNATURE_RULES = """
1 licen+apache apache-2.0 apache (?:software )?licen[sc]e,? (?:version )?v?2(?: 0)?
1 apache apache-2.0 apache 2(?: 0)?(?: licen[sc]ed?)?
1 licen+apache apache-2.0 (?:www )?apache org licenses license 2 0(?: txt| html)?
1 licen+apache apache-1.1 apache (?:software )?licen[sc]e (?:version )?v?1 1
1 licen+apache apache-1.0 apache (?:software )?licen[sc]e (?:version )?v?1 0
2 licen+apache apache apache (?:software )?licen[sc]ed?
2 apache apache apache software foundation
1 gpl gpl-1.0 (?:gnu )?gpl (?:version )?v?1(?: 0)?(?: only| or later)?
1 gpl gpl-2.0 (?:gnu )?gpl (?:version )?v?2(?: 0)?(?: only)?
1 gpl gpl-2.0+ (?:gnu )?gpl (?:version )?v?2(?: 0)? (?:or later|or any later version|or newer)
1 gpl gpl-3.0 (?:gnu )?gpl (?:version )?v?3(?: 0)?(?: only)?
1 gpl gpl-3.0+ (?:gnu )?gpl (?:version )?v?3(?: 0)? (?:or later|or any later version|or newer)
1 gpl gpl-2.0 gplv2
1 gpl gpl-3.0 gplv3
1 licen+general gpl-1.0 (?:gnu )?general public licen[sc]e (?:version )?v?1(?: 0)?
1 licen+general gpl-2.0 (?:gnu )?general public licen[sc]e (?:version )?v?2(?: 0)?
1 licen+general gpl-2.0+ (?:gnu )?general public licen[sc]e (?:version )?v?2(?: 0)? or (?:at your option )?(?:any )?later(?: version)?
1 licen+general gpl-3.0 (?:gnu )?general public licen[sc]e (?:version )?v?3(?: 0)?
1 licen+general gpl-3.0+ (?:gnu )?general public licen[sc]e (?:version )?v?3(?: 0)? or (?:at your option )?(?:any )?later(?: version)?
1 licen+general gpl-2.0+ general public licen[sc]e as published by the free software foundation either version 2 of the license or at your option any later version
1 licen+general gpl-3.0+ general public licen[sc]e as published by the free software foundation either version 3 of the license or at your option any later version
2 licen+general gpl gnu general public licen[sc]e
2 gpl gpl gnu gpl
3 gpl gpl gpl(?:ed)?
1 lgpl lgpl-2.0 (?:gnu )?lgpl (?:version )?v?2(?: 0)?
1 lgpl lgpl-2.1 (?:gnu )?lgpl (?:version )?v?2 1(?: only| or later)?
1 lgpl lgpl-3.0 (?:gnu )?lgpl (?:version )?v?3(?: 0)?(?: only| or later)?
1 lgpl lgpl-2.1 lgplv2 1
1 lgpl lgpl-3.0 lgplv3
1 licen+lesser lgpl-2.1 (?:gnu )?lesser general public licen[sc]e (?:version )?v?2 1
1 licen+lesser lgpl-3.0 (?:gnu )?lesser general public licen[sc]e (?:version )?v?3(?: 0)?
2 licen+lesser lgpl (?:gnu )?lesser general public licen[sc]e
2 licen+library lgpl-2.0 (?:gnu )?library general public licen[sc]e(?: version 2)?
3 lgpl lgpl lgpl
1 licen+affero agpl-3.0 (?:gnu )?affero general public licen[sc]e (?:version )?v?3(?: 0)?
1 licen+affero agpl-1.0 affero general public licen[sc]e (?:version )?v?1(?: 0)?
2 licen+affero agpl (?:gnu )?affero general public licen[sc]e
1 agpl agpl-3.0 (?:gnu )?agpl (?:version )?v?3(?: 0)?(?: only| or later)?
1 agpl agpl-3.0 agplv3
2 agpl agpl agpl
1 licen+documentation gfdl-1.1 (?:gnu )?free documentation licen[sc]e (?:version )?v?1 1
1 licen+documentation gfdl-1.2 (?:gnu )?free documentation licen[sc]e (?:version )?v?1 2
1 licen+documentation gfdl-1.3 (?:gnu )?free documentation licen[sc]e (?:version )?v?1 3
2 licen+documentation gfdl (?:gnu )?free documentation licen[sc]e
2 gfdl gfdl gfdl(?: 1 [123])?
2 licen+mit mit (?:the )?mit licen[sc]ed?
2 licen+mit mit mit style licen[sc]ed?
1 permission mit permission is hereby granted free of charge to any person obtaining a copy of this software
1 permission isc permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
1 permission hpnd permission to use copy modify and distribute this software and its documentation for any purpose
1 warranty mit the software is provided as is without warranty of any kind express or implied
3 warranty warranty-disclaimer without warrant(?:y|ies) of any kind
2 licen+expat mit expat licen[sc]e
2 licen+x11 x11 x11 licen[sc]e
2 licen+isc isc isc licen[sc]ed?
1 bsd 0bsd (?:0bsd|(?:0|zero) clause bsd(?: licen[sc]e)?|bsd (?:0|zero) clause(?: licen[sc]e)?)
1 bsd bsd-1-clause (?:(?:1|one) clause bsd(?: licen[sc]e)?|bsd (?:1|one) clause(?: licen[sc]e)?)
1 bsd bsd-2-clause (?:(?:2|two) clause bsd(?: licen[sc]e)?|bsd (?:2|two) clause(?: licen[sc]e)?)
1 bsd bsd-3-clause (?:(?:3|three) clause bsd(?: licen[sc]e)?|bsd (?:3|three) clause(?: licen[sc]e)?)
1 bsd bsd-4-clause (?:(?:4|four) clause bsd(?: licen[sc]e)?|bsd (?:4|four) clause(?: licen[sc]e)?)
2 bsd bsd-2-clause simplified bsd(?: licen[sc]e)?
2 licen+bsd bsd-2-clause freebsd licen[sc]e
2 bsd bsd-3-clause (?:new|modified|revised) bsd(?: licen[sc]e)?
2 bsd bsd-4-clause (?:original|old) bsd(?: licen[sc]e)?
2 licen+bsd bsd bsd (?:style )?licen[sc]ed?
1 redistribution bsd redistribution and use in source and binary forms with or without modification are permitted
3 redistribution bsd redistributions of source code must retain the above copyright notice
1 endorse bsd-3-clause neither the name of .{1,80}? may be used to endorse or promote products
1 licen+mozilla mpl-1.0 mozilla public licen[sc]e (?:version )?v?1 0
1 licen+mozilla mpl-1.1 mozilla public licen[sc]e (?:version )?v?1 1
1 licen+mozilla mpl-2.0 mozilla public licen[sc]e (?:version )?v?2(?: 0)?
1 mozilla mpl-2.0 mozilla org mpl 2 0
2 licen+mozilla mpl mozilla public licen[sc]e
1 mpl mpl-1.1 mpl (?:version )?v?1 1
1 mpl mpl-2.0 mpl (?:version )?v?2(?: 0)?
1 licen+eclipse epl-1.0 eclipse public licen[sc]e (?:version )?v?1(?: 0)?
1 licen+eclipse epl-2.0 eclipse public licen[sc]e (?:version )?v?2(?: 0)?
2 licen+eclipse epl eclipse public licen[sc]e
2 licen+eclipse edl-1.0 eclipse distribution licen[sc]e(?: (?:version )?v?1(?: 0)?)?
1 epl epl-1.0 epl (?:version )?v?1(?: 0)?
1 epl epl-2.0 epl (?:version )?v?2(?: 0)?
1 licen+european eupl-1.1 european union public licen[sc]e (?:version )?v?1 1
1 licen+european eupl-1.2 european union public licen[sc]e (?:version )?v?1 2
2 licen+european eupl european union public licen[sc]e
2 eupl eupl eupl(?: v?1 [012])?
1 licen+development cddl-1.0 common development and distribution licen[sc]e (?:version )?v?1(?: 0)?
1 licen+development cddl-1.1 common development and distribution licen[sc]e (?:version )?v?1 1
2 licen+development cddl common development and distribution licen[sc]e
2 cddl cddl cddl(?: v?1 [01])?
2 licen+common cpl-1.0 common public licen[sc]e(?: (?:version )?v?1(?: 0)?)?
2 licen+ibm ipl-1.0 ibm public licen[sc]e(?: (?:version )?v?1(?: 0)?)?
2 licen+artistic artistic-1.0 artistic licen[sc]e (?:version )?v?1(?: 0)?
2 licen+artistic artistic-2.0 artistic licen[sc]e (?:version )?v?2(?: 0)?
2 licen+artistic artistic artistic licen[sc]e
2 licen+boost bsl-1.0 boost software licen[sc]e(?: (?:version )?v?1(?: 0)?)?
2 licen+zlib zlib zlib (?:libpng )?licen[sc]e
2 licen+libpng libpng libpng licen[sc]e(?: version 2)?
2 unlicense unlicense (?:the )?unlicen[sc]ed?
1 unencumbered unlicense free and unencumbered software released into the public domain
2 wtfpl wtfpl wtfpl(?: version 2)?
2 beerware beerware beerware(?: licen[sc]e)?
2 licen+python psf-2.0 python software foundation licen[sc]e(?: version 2)?
2 licen+python python-2.0 python licen[sc]e(?: 2 0)?
2 licen+php php-3.0 php licen[sc]e (?:version )?v?3 0
2 licen+php php-3.01 php licen[sc]e (?:version )?v?3 01
2 licen+php php php licen[sc]e
2 licen+ruby ruby ruby licen[sc]e
2 perl perl same terms as perl(?: itself)?
2 licen+postgresql postgresql postgresql licen[sc]e
2 licen+openssl openssl openssl licen[sc]e
2 licen+openldap oldap openldap public licen[sc]e(?: version 2 [0-8])?
2 licen+microsoft ms-pl microsoft public licen[sc]e
2 licen+microsoft ms-rl microsoft reciprocal licen[sc]e
2 licen+academic afl-3.0 academic free licen[sc]e(?: (?:version )?v?3(?: 0)?)?
2 licen+educational ecl-2.0 educational community licen[sc]e(?: (?:version )?v?2(?: 0)?)?
2 licen+open osl-3.0 open software licen[sc]e(?: (?:version )?v?3(?: 0)?)?
2 licen+reciprocal rpl-1.5 reciprocal public licen[sc]e(?: 1 5)?
2 nasa nasa-1.3 nasa open source agreement(?: 1 3)?
2 licen+ncsa ncsa (?:university of illinois )?ncsa open source licen[sc]e
2 licen+sleepycat sleepycat sleepycat licen[sc]e
2 licen+sybase watcom sybase open watcom public licen[sc]e
2 licen+vim vim vim licen[sc]e
2 licen+w3c w3c w3c (?:software (?:notice )?(?:and )?)?(?:document )?licen[sc]e
2 licen+zope zpl-2.0 zope public licen[sc]e (?:version )?v?2 0
2 licen+zope zpl-2.1 zope public licen[sc]e (?:version )?v?2 1
2 licen+zope zpl zope public licen[sc]e
2 qpl qpl-1.0 (?:qpl(?: 1 0)?|q public licen[sc]e)
2 mulan mulan-2.0 mulan (?:permissive software|psl) licen[sc]e(?: version 2)?
2 cecill cecill-2.1 cecill(?: free software licen[sc]e)?(?: (?:version )?v?2 1)?
2 cecill cecill-b cecill b
2 cecill cecill-c cecill c
2 licen+blue blueoak-1.0 blue oak model licen[sc]e(?: 1 0 0)?
2 licen+universal upl-1.0 universal permissive licen[sc]e(?: (?:version )?v?1(?: 0)?)?
2 licen+server sspl-1.0 server side public licen[sc]e(?: (?:version )?v?1(?: 0)?)?
2 sspl sspl-1.0 sspl(?: v?1(?: 0)?)?
2 licen+business busl-1.1 business source licen[sc]e(?: (?:version )?v?1 1)?
2 licen+elastic elastic-2.0 elastic licen[sc]e(?: (?:version )?v?2(?: 0)?)?
2 licen+polyform polyform-nc polyform noncommercial licen[sc]e(?: 1 0 0)?
2 licen+polyform polyform-sb polyform small business licen[sc]e(?: 1 0 0)?
2 commons commons-clause commons clause(?: licen[sc]e condition)?
2 licen+font ofl-1.0 (?:sil )?open font licen[sc]e (?:version )?v?1 0
2 licen+font ofl-1.1 (?:sil )?open font licen[sc]e (?:version )?v?1 1
2 licen+font ofl (?:sil )?open font licen[sc]e
2 licen+ubuntu ubuntu-font ubuntu font licen[sc]e(?: 1 0)?
2 licen+bitstream bitstream-vera bitstream vera (?:font )?licen[sc]e
1 cc cc-by-1.0 cc by 1 0
1 cc cc-by-2.0 cc by 2 0
1 cc cc-by-2.5 cc by 2 5
1 cc cc-by-3.0 cc by 3 0
1 cc cc-by-4.0 cc by 4 0
1 cc cc-by-sa-2.0 cc by sa 2 0
1 cc cc-by-sa-2.5 cc by sa 2 5
1 cc cc-by-sa-3.0 cc by sa 3 0
1 cc cc-by-sa-4.0 cc by sa 4 0
1 cc cc-by-nc-2.0 cc by nc 2 0
1 cc cc-by-nc-2.5 cc by nc 2 5
1 cc cc-by-nc-3.0 cc by nc 3 0
1 cc cc-by-nc-4.0 cc by nc 4 0
1 cc cc-by-nd-3.0 cc by nd 3 0
1 cc cc-by-nd-4.0 cc by nd 4 0
1 cc cc-by-nc-sa-2.0 cc by nc sa 2 0
1 cc cc-by-nc-sa-3.0 cc by nc sa 3 0
1 cc cc-by-nc-sa-4.0 cc by nc sa 4 0
1 cc cc-by-nc-nd-3.0 cc by nc nd 3 0
1 cc cc-by-nc-nd-4.0 cc by nc nd 4 0
2 cc cc-by-sa cc by sa
2 cc cc-by-nc cc by nc
2 cc cc-by-nd cc by nd
2 cc cc-by-nc-sa cc by nc sa
2 cc cc-by-nc-nd cc by nc nd
1 cc0 cc0-1.0 cc0(?: 1 0)?(?: universal)?
1 creative cc0-1.0 creative commons zero(?: v?1 0)?(?: universal)?
1 creative cc-by-3.0 creative commons attribution 3 0(?: unported| international)?(?: licen[sc]e)?
1 creative cc-by-4.0 creative commons attribution 4 0(?: international)?(?: licen[sc]e)?
1 creative cc-by-sa-3.0 creative commons attribution share ?alike 3 0(?: unported)?(?: licen[sc]e)?
1 creative cc-by-sa-4.0 creative commons attribution share ?alike 4 0(?: international)?(?: licen[sc]e)?
1 creative cc-by-nc-4.0 creative commons attribution non ?commercial 4 0(?: international)?(?: licen[sc]e)?
1 creative cc-by-nc-sa-4.0 creative commons attribution non ?commercial share ?alike 4 0(?: international)?(?: licen[sc]e)?
1 creative cc-by-nc-nd-4.0 creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0(?: international)?(?: licen[sc]e)?
1 creative cc-by-nd-4.0 creative commons attribution no ?deriv(?:ative)?s 4 0(?: international)?(?: licen[sc]e)?
2 creative cc-by-sa creative commons attribution share ?alike(?: licen[sc]e)?
2 creative cc-by-nc creative commons attribution non ?commercial(?: licen[sc]e)?
2 creative cc-by-nd creative commons attribution no ?deriv(?:ative)?s(?: licen[sc]e)?
2 creative cc-by creative commons attribution(?: licen[sc]e)?
3 creative creative-commons creative commons(?: licen[sc]ed?)?
1 licen+creativecommons cc-by-4.0 creativecommons org licenses by 4 0
1 licen+creativecommons cc-by-sa-4.0 creativecommons org licenses by sa 4 0
1 licen+creativecommons cc-by-nc-4.0 creativecommons org licenses by nc 4 0
1 creativecommons cc0-1.0 creativecommons org publicdomain zero 1 0
3 creativecommons creative-commons creativecommons org
2 licen+commons odc-by open data commons attribution licen[sc]e(?: v?1 0)?
2 commons odc-pddl open data commons public domain dedication(?: and licen[sc]e)?
2 licen+database odbl-1.0 open database licen[sc]e(?: (?:version )?v?1(?: 0)?)?
2 licen+database dbcl-1.0 database contents licen[sc]e(?: (?:version )?v?1(?: 0)?)?
2 odbl odbl-1.0 odbl(?: 1 0)?
2 licen+sharing cdla-sharing community data licen[sc]e agreement sharing(?: (?:version )?1 0)?
2 licen+permissive cdla-permissive community data licen[sc]e agreement permissive(?: (?:version )?[12] 0)?
2 licen+government ogl-3.0 open government licen[sc]e (?:version )?v?3(?: 0)?
2 licen+government ogl open government licen[sc]e
2 openrail openrail openrail(?: m| licen[sc]e)?
2 domain public-domain (?:in|into|to) the public domain
3 domain public-domain public domain
1 licen+spdx spdx spdx license identifier
3 copyright copyright copyright(?: c)? (?:19|20)[0-9][0-9]
3 copyright copyright all content copyright
3 reserved proprietary no rights reserved
3 reserved some-rights some rights reserved
2 proprietary proprietary proprietary (?:and|or) confidential
2 licen+proprietary proprietary proprietary (?:software )?licen[sc]e
2 confidential proprietary confidential and proprietary
2 reproduc proprietary may not be (?:copied|reproduced|distributed)(?: or| and)? .{0,40}?reproduced
2 unauthori proprietary unauthori[sz]ed (?:copying|use|distribution|reproduction)
2 evaluation evaluation for evaluation (?:purposes )?only
2 commercial non-commercial non commercial (?:use|purposes)(?: only)?
2 noncommercial non-commercial noncommercial (?:use|purposes)(?: only)?
2 academic academic-use for academic (?:use|purposes) only
2 research research-use for research (?:use|purposes) only
2 personal personal-use for personal use only
2 licen+royalty royalty-free royalty free licen[sc]e
2 licen+dual dual-licensed dual licen[sc]ed?
2 licen+user eula end user licen[sc]e agreement
3 terms terms licen[sc]e terms (?:and conditions|apply)
3 licen licensed licensed under
3 licen licensed licenced? under
3 licen license see (?:the )?(?:file )?license(?: file| txt| md)? for (?:details|more information|the full text)
"""


class Rule(NamedTuple):
    level: int
    keywords: tuple[str, ...]
    label: str
    pattern: str
    base: bool


def parse_rules(lines: str, base: bool = False) -> list[Rule]:
    """Rules of a text like the above, one to a line."""
    split = (line.split(" ", 3) for line in lines.strip().splitlines())
    return [Rule(int(level), tuple(keywords.split("+")), label, pattern, base) for level, keywords, label, pattern in split]


RULES = parse_rules(BASE_RULES, base=True) + parse_rules(SIGNATURE_RULES)
